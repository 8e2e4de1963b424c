WITH named AS (
    SELECT TRY_CAST(file_path[1:10] AS DATE) AS date,
        TRY_CAST(regexp_extract(file_path, '/group_(\d+)', 1) AS BIGINT) AS group_id,
        landed_at
    FROM csv_files
    WHERE regexp_full_match(file_path, '(?s)\d{4}-\d\d-\d\d/group_\d+(_.*)?\.csv') AND date IS NOT NULL
)
SELECT group_id, date, count(landed_at) AS file_count, min(landed_at) AS first_landed_at,
    CASE
        WHEN file_count = 0 THEN 'missing'
        WHEN timezone('UTC', first_landed_at) <= date + 1 + TIME '10:15:00' THEN 'on_time'
        ELSE 'late'
    END AS status
FROM (SELECT group_id, date FROM turbine_groups, (SELECT DISTINCT date FROM named))
LEFT JOIN named USING (group_id, date)
GROUP BY group_id, date
