SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, _ingested_at, _source_file
FROM kept_readings
