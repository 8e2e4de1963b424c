WITH on_time AS (
    FROM dated_readings
    WHERE NOT is_late
    QUALIFY row_number() OVER (
        PARTITION BY turbine_id, timestamp
        ORDER BY in_bounds DESC, wind_speed, wind_direction, power_output
    ) = 1
),
earlier AS (
    SELECT turbine_id, timestamp,
        CASE
            WHEN count(power_output) OVER day < 2 THEN NULL
            WHEN NOT bool_and(isfinite(power_output)) OVER day THEN CAST('NaN' AS DOUBLE)
            WHEN min(power_output) OVER day < max(power_output) OVER day
                THEN (power_output - avg(power_output) OVER day) / stddev_samp(power_output) OVER day
        END AS sigmas_before
    FROM on_time
    WINDOW day AS (PARTITION BY turbine_id, date)
    QUALIFY in_bounds
)
SELECT turbine_id, timestamp,
    CASE WHEN is_anomaly THEN 'raised' ELSE 'cleared' END AS flag_change,
    sigmas_before, deviation_sigmas AS sigmas_after
FROM earlier FULL JOIN validated USING (turbine_id, timestamp)
WHERE coalesce(abs(sigmas_before) > 2, false) <> coalesce(is_anomaly, false)
