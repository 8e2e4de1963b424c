WITH faults AS (
    SELECT _source_file AS file_path,
        CASE
            WHEN len(failed_fields) > 0 THEN 'failed_cast'
            WHEN null_fields <> '' THEN 'missing_only'
            WHEN wind_direction_typed NOT BETWEEN 0 AND 360 OR wind_speed_typed < 0 OR power_output_typed < 0
                THEN 'out_of_bounds'
        END AS reason
    FROM typed_text WHERE from_file
    UNION ALL
    SELECT file_path, 'refused' FROM file_records WHERE NOT accepted
)
SELECT file_path, reason, total_rows, count(*) AS affected_rows
FROM (SELECT *, count(*) OVER (PARTITION BY file_path) AS total_rows FROM faults)
WHERE reason IS NOT NULL
GROUP BY ALL
HAVING affected_rows * 20 > total_rows
UNION ALL
SELECT file_path, 'empty', 0, 0 FROM csv_files ANTI JOIN faults USING (file_path)
