SELECT turbine_id, timezone('UTC', date_trunc('hour', timezone('UTC', timestamp))) AS period_start,
    min(power_output) AS min_power_output,
    max(power_output) AS max_power_output,
    avg(power_output) AS avg_power_output,
    avg(wind_speed) AS avg_wind_speed,
    avg(wind_direction) AS avg_wind_direction,
    count(*) AS reading_count
FROM kept_raw
WHERE in_bounds
GROUP BY ALL
