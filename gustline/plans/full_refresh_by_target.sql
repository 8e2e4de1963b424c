SELECT target, turbine_id, date, avg(power_output) AS avg_power_output, count(*) AS reading_count
FROM (
    FROM (
        SELECT 'prod' AS target, * FROM cleansed_raw WHERE in_bounds
        UNION ALL
        SELECT 'dev', * FROM cleansed_raw WHERE in_bounds AND wind_speed BETWEEN 3 AND 25
    )
    QUALIFY row_number() OVER (
        PARTITION BY target, turbine_id, timestamp ORDER BY wind_speed, wind_direction, power_output
    ) = 1
)
GROUP BY ALL
