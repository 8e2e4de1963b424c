SELECT turbine_id, date, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
FROM cleansed_raw
GROUP BY turbine_id, date
QUALIFY 200 * count(*) > sum(count(*)) OVER ()
