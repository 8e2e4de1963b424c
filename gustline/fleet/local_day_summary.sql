SELECT turbine_id, CAST(timezone(zone, timestamp) AS DATE) AS local_date, zone AS time_zone,
    min(power_output) AS min_power_output,
    max(power_output) AS max_power_output,
    avg(power_output) AS avg_power_output,
    avg(wind_speed) AS avg_wind_speed,
    avg(wind_direction) AS avg_wind_direction,
    count(*) AS reading_count
FROM (
    SELECT usable_readings.*,
        CASE WHEN time_zone IN (SELECT name FROM pg_timezone_names()) THEN time_zone ELSE 'UTC' END AS zone
    FROM usable_readings
    LEFT JOIN turbines USING (turbine_id)
    LEFT JOIN turbine_groups USING (group_id)
)
GROUP BY ALL
