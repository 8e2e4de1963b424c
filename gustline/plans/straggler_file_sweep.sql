SELECT file_path,
    ends_with(file_path, '_retry.csv')
        OR NOT starts_with(file_path, CAST(CAST(timezone('UTC', landed_at) AS DATE) - 1 AS VARCHAR))
        AS is_straggler,
    count(*) OVER (PARTITION BY file_path) AS deliveries,
    coalesce(raw_rows, 0) AS raw_rows
FROM csv_files
LEFT JOIN (
    SELECT _source_file AS file_path, count(*) AS raw_rows
    FROM typed_text
    WHERE from_file
    GROUP BY ALL
) USING (file_path)
