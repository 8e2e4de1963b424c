SELECT period, timezone('UTC', date_trunc(period, timezone('UTC', timestamp))) AS period_start, turbine_id,
    min(power_output) AS min_power_output,
    max(power_output) AS max_power_output,
    avg(power_output) AS avg_power_output,
    avg(wind_speed) AS avg_wind_speed,
    avg(wind_direction) AS avg_wind_direction,
    count(*) AS reading_count
FROM (SELECT *, unnest(['hour', 'week', 'month']) AS period FROM valid_readings)
GROUP BY ALL
