WITH scored AS (
    SELECT turbine_id, date, in_bounds,
        CASE
            WHEN count(power_output) OVER day < 2 THEN NULL
            WHEN NOT bool_and(isfinite(power_output)) OVER day THEN CAST('NaN' AS DOUBLE)
            WHEN min(power_output) OVER day < max(power_output) OVER day
                THEN (power_output - avg(power_output) OVER day) / stddev_samp(power_output) OVER day
        END AS sigmas
    FROM kept_raw
    WINDOW day AS (PARTITION BY turbine_id, date)
),
copied AS (SELECT in_bounds, count(*) OVER (PARTITION BY turbine_id, timestamp) AS copies FROM cleansed_raw)
SELECT 'raw' AS stage, count(*) AS row_count FROM raw_readings
UNION ALL SELECT 'cleansed', count(*) FROM cleansed_raw
UNION ALL SELECT 'cast_quarantine', count(*) FROM typed_raw WHERE len(failed_fields) > 0
UNION ALL SELECT 'missing_only', count(*) FROM typed_raw WHERE len(failed_fields) = 0 AND null_fields <> ''
UNION ALL SELECT 'duplicates_collapsed', count(*) - (SELECT count(*) FROM scored) FROM cleansed_raw
UNION ALL SELECT 'bounds_dropped', count(*) FROM scored WHERE NOT in_bounds
UNION ALL SELECT 'validated', count(*) FROM scored WHERE in_bounds
UNION ALL SELECT 'anomalies', count(*) FROM scored WHERE in_bounds AND abs(sigmas) > 2
UNION ALL SELECT 'rule_quarantine', count(*) FROM copied WHERE NOT in_bounds OR copies > 1
UNION ALL SELECT 'summary_rows', count(DISTINCT (turbine_id, date)) FROM scored WHERE in_bounds
