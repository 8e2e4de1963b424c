WITH reasons AS (
    SELECT ingest_date, 'cast' AS stage, unnest(failed_fields) AS reason FROM typed_raw
    UNION ALL
    SELECT CAST(timezone('UTC', _ingested_at) AS DATE), 'rule',
        unnest([
            CASE WHEN wind_direction NOT BETWEEN 0 AND 360 THEN 'wind_direction' END,
            CASE WHEN wind_speed < 0 THEN 'wind_speed' END,
            CASE WHEN power_output < 0 THEN 'power_output' END,
            CASE WHEN copies > 1 THEN 'duplicate' END
        ])
    FROM (SELECT *, count(*) OVER (PARTITION BY turbine_id, timestamp) AS copies FROM cleansed_raw)
)
SELECT ingest_date, stage, reason, count(*) AS row_count, count(*) / any_value(day_rows) AS row_share
FROM reasons
JOIN (SELECT ingest_date, count(*) AS day_rows FROM typed_raw GROUP BY ALL) USING (ingest_date)
WHERE reason IS NOT NULL
GROUP BY ingest_date, stage, reason
