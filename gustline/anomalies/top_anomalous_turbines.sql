WITH weeks AS (
    SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, turbine_id,
        count(*) AS reading_count, count(*) FILTER (is_anomaly) AS anomaly_count,
        anomaly_count / reading_count AS anomaly_share
    FROM validated
    GROUP BY 1, 2
)
SELECT week_start,
    CAST(row_number() OVER (
        PARTITION BY week_start ORDER BY anomaly_share DESC, anomaly_count DESC, turbine_id
    ) AS INTEGER) AS rank_no,
    turbine_id, reading_count, anomaly_count, anomaly_share
FROM weeks
WHERE anomaly_count > 0
QUALIFY rank_no <= 10
