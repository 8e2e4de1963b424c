SELECT turbine_id, issue, count(*) AS reading_count, min(timestamp) AS first_at, max(timestamp) AS last_at
FROM (
    SELECT usable_readings.turbine_id, timestamp,
        unnest([
            CASE WHEN turbines.turbine_id IS NULL THEN 'unregistered' END,
            CASE WHEN date < commissioned_on THEN 'before_commissioning' END,
            CASE WHEN power_output > rated_power THEN 'above_rated' END
        ]) AS issue
    FROM usable_readings LEFT JOIN turbines USING (turbine_id)
)
WHERE issue IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT turbine_id, 'silent', 0, NULL, NULL FROM turbines ANTI JOIN usable_readings USING (turbine_id)
