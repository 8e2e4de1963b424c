WITH days AS (
    SELECT turbine_id, date,
        avg(sin(radians(wind_direction))) AS east, avg(cos(radians(wind_direction))) AS north,
        sqrt(east * east + north * north) AS length,
        (degrees(atan2(east, north)) + 360) % 360 AS angle,
        avg(wind_direction) AS avg_wind_direction, count(*) AS reading_count
    FROM usable_readings
    GROUP BY turbine_id, date
)
SELECT turbine_id, date,
    CASE WHEN length < 1e-6 THEN NULL WHEN least(angle, 360 - angle) < 1e-6 THEN 0 ELSE angle END
        AS circular_direction,
    CASE WHEN length < 1e-6 THEN 0 ELSE length END AS steadiness,
    avg_wind_direction, reading_count
FROM days
