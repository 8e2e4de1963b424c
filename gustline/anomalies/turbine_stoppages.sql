WITH marked AS (
    SELECT *,
        lag(standing) OVER in_order
            AND epoch_us(timestamp) - epoch_us(lag(timestamp) OVER in_order) <= 7200000000 AS continues
    FROM (SELECT *, power_output = 0 AND wind_speed BETWEEN 5 AND 22 AS standing FROM usable_readings)
    WINDOW in_order AS (PARTITION BY turbine_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY turbine_id ORDER BY timestamp) AS run
    FROM marked
    WHERE standing
),
stoppages AS (
    SELECT turbine_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
        count(*) AS reading_count, max(wind_speed) AS max_wind_speed
    FROM numbered
    GROUP BY turbine_id, run
    HAVING count(*) >= 2
)
SELECT stoppages.*, count(visit_id) OVER stoppage AS visit_count, visit_id, visit_kind
FROM stoppages
LEFT JOIN service_visits
    ON service_visits.turbine_id = stoppages.turbine_id
    AND opened_at <= started_at AND started_at < coalesce(closed_at, 'infinity')
WINDOW stoppage AS (PARTITION BY stoppages.turbine_id, started_at)
QUALIFY row_number() OVER (stoppage ORDER BY opened_at DESC, visit_id DESC) = 1
