SELECT validated.turbine_id, timestamp, power_output, deviation_sigmas,
    count(visit_id) OVER reading AS visit_count, visit_id, visit_kind
FROM validated
LEFT JOIN service_visits
    ON service_visits.turbine_id = validated.turbine_id
    AND opened_at <= timestamp AND timestamp < coalesce(closed_at, 'infinity')
WHERE is_anomaly
WINDOW reading AS (PARTITION BY validated.turbine_id, timestamp)
QUALIFY row_number() OVER (reading ORDER BY opened_at DESC, visit_id DESC) = 1
