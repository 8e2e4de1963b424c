SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, last_ingested_at
FROM usable_readings
JOIN (SELECT turbine_id, max(_ingested_at) AS last_ingested_at FROM typed_readings GROUP BY ALL)
    USING (turbine_id)
QUALIFY row_number() OVER (PARTITION BY turbine_id ORDER BY timestamp DESC) = 1
