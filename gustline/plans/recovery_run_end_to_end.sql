WITH bound AS (
    SELECT list_transform(
        ['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output'],
        lambda name: trim(fields[list_position(list_transform(header, lambda own: lower(trim(own))), name)])
    ) AS texts
    FROM file_records
),
repaired AS (
    SELECT
        CASE
            WHEN regexp_full_match(texts[1], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?')
                THEN timezone('UTC', TRY_CAST(texts[1] AS TIMESTAMP))
            WHEN regexp_full_match(texts[1], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN TRY_CAST(texts[1] AS TIMESTAMPTZ)
        END AS timestamp,
        TRY_CAST(regexp_extract(texts[2], '^([+-]?\d+) *(\.0)?$', 1) AS INTEGER) AS turbine_id,
        TRY_CAST(translate(regexp_replace(texts[3], ' m/s$', ''), ',_', '.?') AS DOUBLE) AS wind_speed,
        TRY_CAST(regexp_extract(texts[4], '^([+-]?\d+) *(\.0)?°?$', 1) AS INTEGER) AS wind_direction,
        TRY_CAST(translate(regexp_replace(texts[5], ' MW$', ''), ',_', '.?') AS DOUBLE) AS power_output
    FROM bound
)
SELECT turbine_id, CAST(timezone('UTC', timestamp) AS DATE) AS date,
    min(power_output) AS min_power_output,
    max(power_output) AS max_power_output,
    avg(power_output) AS avg_power_output,
    avg(wind_speed) AS avg_wind_speed,
    avg(wind_direction) AS avg_wind_direction,
    count(*) AS reading_count
FROM (
    FROM repaired
    WHERE timestamp IS NOT NULL AND turbine_id IS NOT NULL
        AND wind_direction BETWEEN 0 AND 360 AND wind_speed >= 0 AND power_output >= 0
    QUALIFY row_number() OVER (
        PARTITION BY turbine_id, timestamp ORDER BY wind_speed, wind_direction, power_output
    ) = 1
)
GROUP BY ALL
