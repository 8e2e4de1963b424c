WITH loads AS (
    SELECT turbine_id, date, group_id, power_output / rated_power AS load,
        count(*) OVER others AS peers,
        avg(power_output / rated_power) OVER others AS peer_load
    FROM usable_readings JOIN rated_turbines USING (turbine_id)
    WHERE group_id IS NOT NULL
    WINDOW others AS (
        PARTITION BY group_id, timestamp
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT turbine_id, date, group_id, count(*) AS compared_count, avg(load) AS avg_load,
    avg(peer_load) AS avg_peer_load, avg_load / nullif(avg_peer_load, 0) AS load_ratio
FROM loads
WHERE peers >= 2
GROUP BY turbine_id, date, group_id
