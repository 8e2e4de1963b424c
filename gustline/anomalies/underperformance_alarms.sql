WITH loads AS (
    SELECT turbine_id, date, group_id, avg(power_output) / any_value(rated_power) AS daily_load
    FROM usable_readings JOIN rated_turbines USING (turbine_id)
    WHERE group_id IS NOT NULL
    GROUP BY ALL
),
shortfalls AS (
    SELECT turbine_id, date, daily_load,
        median(daily_load) OVER (PARTITION BY group_id, date) - daily_load AS shortfall
    FROM loads
)
SELECT * EXCLUDE (so_far),
    list_reduce(so_far, lambda total, step: greatest(0, total + step - 0.02), CAST(0 AS DOUBLE)) AS cusum,
    cusum > 0.15 AS is_alarm
FROM (SELECT *, list(shortfall) OVER (PARTITION BY turbine_id ORDER BY date) AS so_far FROM shortfalls)
