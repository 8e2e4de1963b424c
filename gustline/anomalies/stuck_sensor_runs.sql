WITH fields AS (
    SELECT turbine_id, timestamp,
        unnest(['wind_speed', 'wind_direction']) AS field_name,
        unnest([wind_speed, wind_direction]) AS value
    FROM usable_readings
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY turbine_id, field_name ORDER BY timestamp)
        - row_number() OVER (PARTITION BY turbine_id, field_name, value ORDER BY timestamp) AS run
    FROM fields
)
SELECT turbine_id, field_name, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    value AS stuck_value, count(*) AS reading_count
FROM numbered
GROUP BY turbine_id, field_name, value, run
HAVING count(*) >= 6 AND epoch_us(ended_at) - epoch_us(started_at) >= 10800000000
