SELECT group_id,
    CAST((wind_direction + 15) % 360 // 30 AS INTEGER) AS sector,
    CAST(least(floor(wind_speed / 5), 4) AS INTEGER) AS speed_class,
    count(*) AS reading_count,
    count(*) / sum(count(*)) OVER (PARTITION BY group_id) AS reading_share,
    avg(power_output) AS avg_power_output
FROM usable_readings JOIN turbines USING (turbine_id)
WHERE group_id IS NOT NULL
GROUP BY group_id, sector, speed_class
