SELECT turbine_id, timestamp, power_output,
    count(*) OVER week AS baseline_count,
    avg(power_output) OVER week AS baseline_mean,
    stddev_samp(power_output) OVER week AS baseline_sigma,
    (power_output - baseline_mean) / baseline_sigma AS deviation_sigmas
FROM usable_readings
WINDOW week AS (
    PARTITION BY turbine_id ORDER BY date - DATE '1970-01-01' RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING
)
QUALIFY min(power_output) OVER week < max(power_output) OVER week AND abs(deviation_sigmas) > 2
