WITH days AS (
    SELECT turbine_id, date, group_id, count(*) AS reading_count,
        avg(sin(radians(wind_direction))) AS east, avg(cos(radians(wind_direction))) AS north
    FROM usable_readings JOIN turbines USING (turbine_id)
    GROUP BY ALL
),
compared AS (
    SELECT own.*, count(*) AS peers, avg(peer.east) AS site_east, avg(peer.north) AS site_north
    FROM days AS own JOIN days AS peer USING (group_id, date)
    WHERE own.turbine_id <> peer.turbine_id
    GROUP BY ALL
)
SELECT turbine_id, date, group_id, reading_count, peers,
    (degrees(atan2(east, north) - atan2(site_east, site_north)) + 540) % 360 - 180 AS offset_degrees
FROM compared
WHERE peers >= 2 AND abs(offset_degrees) > 15
    AND sqrt(least(east ** 2 + north ** 2, site_east ** 2 + site_north ** 2)) >= 0.5
