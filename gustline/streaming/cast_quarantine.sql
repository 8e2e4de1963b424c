SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output,
    array_to_string(failed_fields, ',') AS validation_errors_summary, _ingested_at, _source_file
FROM typed_raw
WHERE len(failed_fields) > 0
