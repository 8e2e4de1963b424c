SELECT turbine_id, date, count(*) AS reading_count,
    any_value(mean_power_output) AS mean_power,
    any_value(sigma) AS sigma_power,
    mean_power - 2 * sigma_power AS lower_limit,
    mean_power + 2 * sigma_power AS upper_limit
FROM scored_readings
GROUP BY turbine_id, date
