SELECT ingest_date, field_name, count(*) AS row_count,
    count(*) FILTER (text IS NULL) AS blank_count,
    count(*) FILTER (list_contains(failed_fields, field_name)) AS failed_count,
    count(*) FILTER (list_contains(string_split(null_fields, ','), field_name)) AS null_count
FROM (
    SELECT ingest_date, failed_fields, null_fields,
        unnest(['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output']) AS field_name,
        unnest([timestamp, turbine_id, wind_speed, wind_direction, power_output]) AS text
    FROM typed_raw
)
GROUP BY ALL
