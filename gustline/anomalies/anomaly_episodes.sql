WITH marked AS (
    SELECT *,
        lag(is_anomaly) OVER in_order
            AND epoch_us(timestamp) - epoch_us(lag(timestamp) OVER in_order) <= 3600000000 AS continues
    FROM validated
    WINDOW in_order AS (PARTITION BY turbine_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY turbine_id ORDER BY timestamp) AS episode
    FROM marked
    WHERE is_anomaly
)
SELECT turbine_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS reading_count, max(abs(deviation_sigmas)) AS peak_sigmas
FROM numbered
GROUP BY turbine_id, episode
