SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, _ingested_at, _source_file,
    timestamp_typed, turbine_id_typed, wind_speed_typed, wind_direction_typed, power_output_typed
FROM typed_raw
