WITH scored AS (
    SELECT turbine_id, date,
        CASE
            WHEN count(*) OVER day < 2 THEN NULL
            WHEN NOT bool_and(isfinite(power_output)) OVER day THEN CAST('NaN' AS DOUBLE)
            WHEN min(power_output) OVER day < max(power_output) OVER day
                THEN (power_output - avg(power_output) OVER day) / stddev_samp(power_output) OVER day
        END AS sigmas
    FROM kept_raw
    WINDOW day AS (PARTITION BY turbine_id, date)
    QUALIFY in_bounds
),
copied AS (SELECT in_bounds, count(*) OVER (PARTITION BY turbine_id, timestamp) AS copies FROM cleansed_raw)
SELECT 'cleansed' AS flow_name, count(*) AS input_rows, count(*) FILTER (null_fields = '') AS output_rows
FROM typed_raw
UNION ALL SELECT 'cast_quarantine', count(*), count(*) FILTER (len(failed_fields) > 0) FROM typed_raw
UNION ALL SELECT 'validated', count(*), (SELECT count(*) FROM scored) FROM copied
UNION ALL SELECT 'rule_quarantine', count(*), count(*) FILTER (NOT in_bounds OR copies > 1) FROM copied
UNION ALL SELECT 'anomalies', count(*), count(*) FILTER (abs(sigmas) > 2) FROM scored
UNION ALL SELECT 'daily_summary', count(*), count(DISTINCT (turbine_id, date)) FROM scored
