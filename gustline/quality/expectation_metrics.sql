SELECT 'cleansed' AS stage,
    unnest(['valid_timestamp', 'valid_turbine_id', 'valid_wind_speed', 'valid_wind_direction',
        'valid_power_output']) AS rule_name,
    unnest([count(timestamp_typed), count(turbine_id_typed), count(wind_speed_typed),
        count(wind_direction_typed), count(power_output_typed)]) AS passed,
    count(*) - passed AS failed
FROM typed_raw
UNION ALL
SELECT 'validated',
    unnest(['valid_wind_direction', 'valid_wind_speed', 'valid_power_output']),
    unnest([count(*) FILTER (wind_direction BETWEEN 0 AND 360), count(*) FILTER (wind_speed >= 0),
        count(*) FILTER (power_output >= 0)]) AS passed,
    count(*) - passed
FROM kept_raw
