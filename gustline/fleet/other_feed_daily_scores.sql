WITH kept AS (
    SELECT event_type, ts, CAST(ts AS DATE) AS date, min(value) AS value
    FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND value >= 0 AND isfinite(value)
    GROUP BY ALL
),
scored AS (
    SELECT *,
        CASE
            WHEN count(value) OVER day < 2 THEN NULL
            WHEN NOT bool_and(isfinite(value)) OVER day THEN CAST('NaN' AS DOUBLE)
            WHEN min(value) OVER day < max(value) OVER day
                THEN (value - avg(value) OVER day) / stddev_samp(value) OVER day
        END AS sigmas
    FROM kept
    WINDOW day AS (PARTITION BY event_type, date)
)
SELECT event_type, date, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
    count(*) AS reading_count, count(*) FILTER (abs(sigmas) > 2) AS anomaly_count
FROM scored
GROUP BY ALL
