SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, _ingested_at, _source_file,
    null_fields, len(failed_fields) = 0 AS missing_only
FROM typed_raw
WHERE null_fields <> ''
