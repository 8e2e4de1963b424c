WITH held AS (
    SELECT turbine_id, date, power_output, epoch_us(timestamp) AS since,
        least(lead(epoch_us(timestamp)) OVER (PARTITION BY turbine_id ORDER BY timestamp), since + 3600000000)
            AS until,
        epoch_us(CAST(date + 1 AS TIMESTAMP)) AS midnight
    FROM usable_readings
),
shares AS (
    SELECT turbine_id, date, power_output, (least(until, midnight) - since) / 3.6e9 AS hours FROM held
    UNION ALL
    SELECT turbine_id, date + 1, power_output, (until - midnight) / 3.6e9 FROM held WHERE until > midnight
)
SELECT turbine_id, date, sum(hours) AS covered_hours, sum(power_output * hours) AS energy_mwh,
    energy_mwh / (any_value(rated_power) * covered_hours) AS capacity_factor
FROM shares LEFT JOIN rated_turbines USING (turbine_id)
GROUP BY turbine_id, date
