WITH first_arrivals AS (
    FROM dated_readings
    WHERE in_bounds AND isfinite(wind_speed) AND isfinite(power_output)
    QUALIFY row_number() OVER (
        PARTITION BY turbine_id, timestamp
        ORDER BY _ingested_at, wind_speed, wind_direction, power_output
    ) = 1
)
SELECT turbine_id, timestamp, power_output, _ingested_at,
    count(*) OVER known AS observations,
    avg(power_output) OVER known AS mean_power_output,
    CASE
        WHEN count(power_output) OVER known < 2 THEN NULL
        WHEN NOT bool_and(isfinite(power_output)) OVER known THEN CAST('NaN' AS DOUBLE)
        WHEN min(power_output) OVER known < max(power_output) OVER known
            THEN (power_output - avg(power_output) OVER known) / stddev_samp(power_output) OVER known
    END AS deviation_sigmas
FROM first_arrivals
WINDOW known AS (PARTITION BY turbine_id, date ORDER BY _ingested_at)
QUALIFY abs(deviation_sigmas) > 2
