SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, deviation_sigmas, is_anomaly
FROM validated
