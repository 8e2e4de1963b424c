SELECT timestamp, turbine_id,
    coalesce(incoming.wind_speed, stored.wind_speed) AS wind_speed,
    coalesce(incoming.wind_direction, stored.wind_direction) AS wind_direction,
    coalesce(incoming.power_output, stored.power_output) AS power_output,
    CASE
        WHEN incoming.date IS NULL THEN 'kept'
        WHEN stored.date IS NULL THEN 'inserted'
        WHEN incoming.wind_speed = stored.wind_speed
            AND incoming.wind_direction = stored.wind_direction
            AND incoming.power_output = stored.power_output THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM valid_readings AS stored
FULL JOIN (FROM kept_raw WHERE in_bounds) AS incoming USING (turbine_id, timestamp)
