WITH held AS (
    SELECT turbine_id, date, timestamp, power_output,
        least(epoch_us(lead(timestamp) OVER in_order) - epoch_us(timestamp), 3600000000) / 3600000000 AS hours,
        coalesce(median(power_output) FILTER (power_output > 0) OVER same_wind, 0) AS expected
    FROM usable_readings
    WINDOW in_order AS (PARTITION BY turbine_id ORDER BY timestamp),
        same_wind AS (PARTITION BY turbine_id, floor(wind_speed * 2))
)
SELECT turbine_id, date,
    CASE
        WHEN EXISTS (
            FROM service_visits AS visit
            WHERE visit.turbine_id = held.turbine_id AND opened_at <= timestamp
                AND (closed_at IS NULL OR timestamp < closed_at)
        ) THEN 'service'
        WHEN power_output = 0 THEN 'standstill'
        ELSE 'running'
    END AS cause,
    sum(hours) AS held_hours,
    sum(power_output * hours) AS energy_mwh,
    sum(expected * hours) AS expected_mwh,
    expected_mwh - energy_mwh AS lost_mwh
FROM held
GROUP BY 1, 2, 3
