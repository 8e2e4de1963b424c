SELECT _source_file AS file_path,
    count(*) AS raw_rows,
    count(*) FILTER (null_fields = '') AS cleansed_rows,
    count(*) FILTER (len(failed_fields) > 0) AS quarantined_rows,
    count(*) FILTER (null_fields <> '' AND len(failed_fields) = 0) AS missing_only_rows
FROM typed_text
WHERE from_file
GROUP BY ALL
