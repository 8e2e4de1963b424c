SELECT regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
    count(*) AS deliveries,
    count(*) - count(DISTINCT file_path) AS overwrites,
    count(*) FILTER (content = '') AS empty_files,
    CAST(sum(strlen(content)) AS BIGINT) AS total_bytes,
    max(strlen(content)) AS largest_bytes
FROM csv_files
GROUP BY ALL
