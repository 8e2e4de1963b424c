SELECT rollup_level, coalesce(unit, 'unknown') AS unit_name,
    CAST(date_trunc('week', date) AS DATE) AS week_start,
    count(DISTINCT turbine_id) AS turbine_count,
    count(*) AS reading_count,
    max(power_output) AS max_power_output,
    avg(power_output) AS avg_power_output,
    avg(wind_speed) AS avg_wind_speed
FROM (
    SELECT usable_readings.*,
        unnest(['group', 'region', 'fleet']) AS rollup_level,
        unnest([CAST(turbines.group_id AS VARCHAR), region_name, 'all']) AS unit
    FROM usable_readings
    LEFT JOIN turbines USING (turbine_id)
    LEFT JOIN turbine_groups USING (group_id)
)
GROUP BY ALL
