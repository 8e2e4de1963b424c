WITH RECURSIVE passes AS (
    SELECT turbine_id, date, power_output, 0 AS pass FROM usable_readings
    UNION ALL
    SELECT turbine_id, date, power_output, pass + 1
    FROM passes
    WHERE pass <= 10
    WINDOW day AS (PARTITION BY turbine_id, date)
    QUALIFY min(power_output) OVER day = max(power_output) OVER day
        OR abs(power_output - avg(power_output) OVER day) <= 2.000000001 * stddev_samp(power_output) OVER day
),
sizes AS (
    SELECT turbine_id, date, pass, count(*) AS size, avg(power_output) AS mean, stddev_samp(power_output) AS sigma
    FROM passes
    GROUP BY ALL
)
SELECT turbine_id, date, max(size) AS reading_count,
    any_value(size) FILTER (pass = 10) AS kept_count,
    CAST(count(DISTINCT size) FILTER (pass <= 10) - 1 AS INTEGER) AS rounds,
    any_value(mean) FILTER (pass = 10) AS clipped_mean,
    any_value(sigma) FILTER (pass = 10) AS clipped_sigma,
    min(size) = kept_count AS converged
FROM sizes
GROUP BY turbine_id, date
