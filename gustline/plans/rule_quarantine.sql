SELECT *,
    concat_ws(',',
        CASE WHEN wind_direction < 0 OR wind_direction > 360 THEN 'wind_direction' END,
        CASE WHEN wind_speed < 0 THEN 'wind_speed' END,
        CASE WHEN power_output < 0 THEN 'power_output' END,
        CASE WHEN count(*) OVER (PARTITION BY turbine_id, timestamp) > 1 THEN 'duplicate' END
    ) AS validation_errors_summary
FROM typed_readings
QUALIFY validation_errors_summary <> ''
