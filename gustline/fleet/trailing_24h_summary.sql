SELECT turbine_id, timestamp,
    count(*) OVER past_day AS reading_count,
    min(power_output) OVER past_day AS min_power_output,
    max(power_output) OVER past_day AS max_power_output,
    avg(power_output) OVER past_day AS avg_power_output
FROM usable_readings
WINDOW past_day AS (
    PARTITION BY turbine_id ORDER BY epoch_us(timestamp) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
