SELECT file_path,
    CASE WHEN list_sort(header) = list_sort(pinned) THEN 'reordered' ELSE 'changed' END AS status,
    array_to_string(list_filter(pinned, lambda name: NOT list_contains(header, name)), ',') AS missing_columns,
    array_to_string(list_filter(header, lambda name: NOT list_contains(pinned, name)), ',') AS extra_columns
FROM (
    SELECT *, ['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output'] AS pinned
    FROM file_headers
)
WHERE header <> pinned
UNION ALL
SELECT file_path, 'empty', '', '' FROM csv_files ANTI JOIN file_headers USING (file_path)
