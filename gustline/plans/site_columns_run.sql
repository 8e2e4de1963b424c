WITH bound AS (
    SELECT file_path, list_transform(
        ['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output'],
        lambda name: trim(fields[list_position(list_transform(header, lambda own: lower(own)), name)])
    ) AS texts
    FROM file_records
),
typed AS (
    SELECT file_path,
        regexp_full_match(texts[1], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)?')
            AND TRY_CAST(texts[1] AS TIMESTAMP) IS NOT NULL
            AND TRY_CAST(regexp_extract(texts[2], '^[+-]?\d+$') AS INTEGER) IS NOT NULL
            AND TRY_CAST(regexp_replace(texts[3], '[_\r]', '?') AS DOUBLE) IS NOT NULL
            AND TRY_CAST(regexp_extract(texts[4], '^[+-]?\d+$') AS INTEGER) IS NOT NULL AS others_cast,
        TRY_CAST(regexp_replace(texts[5], '[_\r]', '?') AS DOUBLE) AS power_output
    FROM bound
),
files AS (
    SELECT file_path, count(*) AS raw_rows,
        count(power_output) FILTER (others_cast) AS cleansed_rows,
        max(power_output) FILTER (others_cast) AS max_power_output
    FROM typed GROUP BY ALL
),
filled AS (
    SELECT file_path, CAST(position AS INTEGER) AS column_no, header[position] AS column_name,
        count(nullif(fields[position], '')) AS filled_rows
    FROM (SELECT *, generate_subscripts(header, 1) AS position FROM file_records)
    GROUP BY ALL
)
FROM filled JOIN files USING (file_path)
