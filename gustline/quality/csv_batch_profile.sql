SELECT file_path,
    CAST(coalesce(len(any_value(file_headers.header)), 0) AS INTEGER) AS header_fields,
    count(record_no) AS record_count,
    count(*) FILTER (len(fields) < len(file_records.header)) AS short_records,
    count(*) FILTER (len(fields) > len(file_records.header)) AS long_records,
    CAST(coalesce(sum(
        len(file_records.header)
        - len(list_filter(fields[1:len(file_records.header)], lambda field: field <> ''))
    ), 0) AS BIGINT) AS null_fields
FROM csv_files
LEFT JOIN file_headers USING (file_path)
LEFT JOIN file_records USING (file_path)
GROUP BY file_path
