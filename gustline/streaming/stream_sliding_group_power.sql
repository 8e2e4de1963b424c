SELECT group_id,
    to_timestamp((floor(epoch(timestamp) / 7200) - slides) * 7200) AS window_start,
    to_timestamp((floor(epoch(timestamp) / 7200) - slides + 3) * 7200) AS window_end,
    count(*) AS reading_count,
    avg(power_output) AS avg_power_output,
    max(power_output) AS max_power_output,
    avg(wind_speed) AS avg_wind_speed
FROM (SELECT *, unnest([0, 1, 2]) AS slides FROM usable_readings)
JOIN turbines USING (turbine_id)
WHERE group_id IS NOT NULL
GROUP BY ALL
