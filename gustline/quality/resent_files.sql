SELECT file_path,
    first(file_path) OVER copies AS original_path,
    (epoch_us(landed_at) - epoch_us(first(landed_at) OVER copies)) / 1e6 AS delay_seconds,
    strlen(content) AS content_bytes
FROM csv_files
WHERE file_path IN (SELECT file_path FROM file_records)
WINDOW copies AS (PARTITION BY content ORDER BY landed_at, file_path)
QUALIFY file_path <> original_path
