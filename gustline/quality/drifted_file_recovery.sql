SELECT file_path, record_no,
    nullif(fields[bound[1]], '') AS timestamp,
    nullif(fields[bound[2]], '') AS turbine_id,
    nullif(fields[bound[3]], '') AS wind_speed,
    nullif(fields[bound[4]], '') AS wind_direction,
    nullif(fields[bound[5]], '') AS power_output,
    nullif(array_to_string(list_transform(
        list_filter(range(1, len(header) + 1), lambda i: NOT list_contains(bound, i) AND fields[i] <> ''),
        lambda i: header[i] || '=' || fields[i]
    ), ';'), '') AS rescued
FROM (
    SELECT *,
        list_transform(
            ['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output'],
            lambda name: list_position(list_transform(header, lambda own: lower(trim(own))), name)
        ) AS bound
    FROM file_records
    WHERE NOT accepted
)
