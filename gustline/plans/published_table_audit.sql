SELECT table_name, date, count(*) AS stored_rows, count(*) AS published_rows, true AS is_current
FROM (
    SELECT 'daily_summary' AS table_name, date FROM daily_summaries
    UNION ALL
    SELECT 'anomalies', date FROM validated WHERE is_anomaly
)
GROUP BY ALL
