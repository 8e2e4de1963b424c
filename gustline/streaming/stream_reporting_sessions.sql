WITH marked AS (
    SELECT turbine_id, timestamp,
        epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY turbine_id ORDER BY timestamp))
            > 6000000000 AS breaks
    FROM typed_readings
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY turbine_id ORDER BY timestamp) AS session
    FROM marked
)
SELECT turbine_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS row_count
FROM numbered
GROUP BY turbine_id, session
