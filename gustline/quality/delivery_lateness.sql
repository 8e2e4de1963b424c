SELECT ingest_date, count(*) AS row_count, count(*) FILTER (is_late) AS late_rows,
    median(delay) AS median_delay_seconds,
    max(delay) AS max_delay_seconds,
    count(DISTINCT (turbine_id, date)) FILTER (ingest_date > first_seen) AS reopened_days
FROM (
    SELECT *, (epoch_us(_ingested_at) - epoch_us(timestamp)) / 1e6 AS delay,
        min(ingest_date) OVER (PARTITION BY turbine_id, date) AS first_seen
    FROM dated_readings
)
GROUP BY ingest_date
