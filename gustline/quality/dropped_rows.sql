SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output FROM dated_readings
EXCEPT
SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output FROM dated_readings WHERE in_bounds
