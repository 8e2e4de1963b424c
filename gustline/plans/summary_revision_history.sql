WITH runs AS (SELECT DISTINCT turbine_id, date, _ingested_at AS run FROM dated_readings WHERE in_bounds),
counted AS (
    SELECT turbine_id, date, run, power_output, _ingested_at
    FROM runs JOIN dated_readings USING (turbine_id, date)
    WHERE in_bounds AND _ingested_at <= run
    QUALIFY row_number() OVER (
        PARTITION BY turbine_id, timestamp, run
        ORDER BY wind_speed, wind_direction, power_output, _ingested_at
    ) = 1
)
SELECT turbine_id, date, run AS valid_from,
    lead(run) OVER (PARTITION BY turbine_id, date ORDER BY run) AS valid_to,
    count(*) AS reading_count,
    min(power_output) AS min_power_output,
    max(power_output) AS max_power_output,
    avg(power_output) AS avg_power_output
FROM counted
GROUP BY turbine_id, date, run
HAVING max(_ingested_at) = run
