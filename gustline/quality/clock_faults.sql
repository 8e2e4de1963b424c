SELECT turbine_id, _source_file,
    CASE
        WHEN timestamp > _ingested_at THEN 'ahead'
        WHEN epoch_us(_ingested_at) - epoch_us(timestamp) > 365 * 86400000000 THEN 'reset'
    END AS fault,
    count(*) AS row_count,
    min(timestamp) AS first_stamp,
    max(timestamp) AS last_stamp,
    count(DISTINCT date) AS false_days
FROM dated_readings
WHERE fault IS NOT NULL
GROUP BY ALL
