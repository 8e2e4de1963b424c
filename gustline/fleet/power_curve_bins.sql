SELECT coalesce(nullif(lower(trim(model)), ''), 'unknown') AS model,
    floor(wind_speed * 2) / 2 AS bin_start,
    count(*) AS reading_count,
    count(DISTINCT turbine_id) AS turbine_count,
    avg(power_output) AS mean_power,
    median(power_output) AS median_power,
    stddev_samp(power_output) AS sigma_power
FROM usable_readings LEFT JOIN turbines USING (turbine_id)
GROUP BY 1, 2
