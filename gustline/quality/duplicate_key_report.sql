SELECT turbine_id, timestamp, count(*) AS copies,
    count(DISTINCT (wind_speed, wind_direction, power_output)) AS distinct_payloads,
    distinct_payloads > 1 AS is_conflict,
    count(DISTINCT _source_file) AS file_count,
    min(_ingested_at) AS first_ingested_at,
    max(_ingested_at) AS last_ingested_at
FROM typed_readings
GROUP BY turbine_id, timestamp
HAVING count(*) > 1
