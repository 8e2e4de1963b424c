SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output,
    CASE
        WHEN count(power_output) OVER day < 2 THEN NULL
        WHEN NOT bool_and(isfinite(power_output)) OVER day THEN CAST('NaN' AS DOUBLE)
        WHEN min(power_output) OVER day < max(power_output) OVER day
            THEN (power_output - avg(power_output) OVER day) / stddev_samp(power_output) OVER day
    END AS deviation_sigmas,
    coalesce(abs(deviation_sigmas) > 2, false) AS is_anomaly
FROM dated_readings
WINDOW day AS (PARTITION BY turbine_id, date)
