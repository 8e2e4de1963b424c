WITH versions AS (
    SELECT version, turbine_id, date,
        [min(power_output), max(power_output), avg(power_output), avg(wind_speed), avg(wind_direction), count(*)] AS measures
    FROM (
        FROM (SELECT *, unnest([1, 2, 3]) AS version FROM dated_readings WHERE in_bounds)
        WHERE CASE version
            WHEN 1 THEN ingest_date < DATE '2024-03-25'
            WHEN 2 THEN true
            ELSE _source_file NOT IN (
                SELECT _source_file FROM typed_readings WHERE NOT (isfinite(wind_speed) AND isfinite(power_output))
            )
        END
        QUALIFY row_number() OVER (
            PARTITION BY version, turbine_id, timestamp ORDER BY wind_speed, wind_direction, power_output
        ) = 1
    )
    GROUP BY version, turbine_id, date
),
paired AS (
    SELECT *, coalesce(measures, earlier) AS shown
    FROM versions
    FULL JOIN (
        SELECT version + 1 AS version, turbine_id, date, measures AS earlier FROM versions WHERE version < 3
    ) USING (version, turbine_id, date)
)
SELECT ['first_run', 'second_run', 'withdrawal'][version] AS step,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN measures IS NULL THEN 'delete' ELSE 'update' END AS change,
    turbine_id, date,
    shown[1] AS min_power_output,
    shown[2] AS max_power_output,
    shown[3] AS avg_power_output,
    shown[4] AS avg_wind_speed,
    shown[5] AS avg_wind_direction,
    CAST(shown[6] AS BIGINT) AS reading_count
FROM paired
WHERE earlier IS NULL OR measures IS NULL OR NOT list_bool_and(list_transform(
    range(1, 7),
    lambda i: earlier[i] = measures[i]
        OR isfinite(earlier[i]) AND abs(earlier[i] - measures[i]) <= abs(earlier[i]) * 1e-10
))
