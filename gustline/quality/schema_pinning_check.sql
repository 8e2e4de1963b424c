SELECT file_path,
    CASE
        WHEN header IS NULL THEN 'empty'
        WHEN header = pinned THEN 'ok'
        WHEN list_sort(header) = list_sort(pinned) THEN 'reordered'
        ELSE 'changed'
    END AS status,
    coalesce(array_to_string(list_filter(pinned, lambda name: NOT list_contains(header, name)), ','), '')
        AS missing_columns,
    coalesce(array_to_string(list_filter(header, lambda name: NOT list_contains(pinned, name)), ','), '')
        AS extra_columns
FROM (
    SELECT file_path, header,
        (SELECT header FROM file_headers ORDER BY landed_at, file_path LIMIT 1) AS pinned
    FROM csv_files LEFT JOIN file_headers USING (file_path)
)
