SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, date, deviation_sigmas,
    count(*) OVER (PARTITION BY turbine_id, date) AS observations, mean_power_output
FROM validated
QUALIFY is_anomaly
