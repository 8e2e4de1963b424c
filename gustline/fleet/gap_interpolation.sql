SELECT timestamp, turbine_id, wind_speed, wind_direction, power_output, false AS is_filled
FROM usable_readings
UNION ALL
SELECT gap_start + to_microseconds(elapsed), turbine_id,
    wind_speed + (next_speed - wind_speed) * elapsed / micros,
    wind_direction,
    power_output + (next_power - power_output) * elapsed / micros,
    true
FROM (SELECT *, unnest(range(step, micros, step)) AS elapsed FROM (FROM gaps WHERE micros <= 21600000000))
