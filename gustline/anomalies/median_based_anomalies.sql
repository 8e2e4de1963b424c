SELECT turbine_id, timestamp, power_output, median_power,
    median(abs(power_output - median_power)) OVER (PARTITION BY turbine_id, date) AS mad_power,
    0.6745 * (power_output - median_power) / nullif(mad_power, 0) AS robust_score
FROM (
    SELECT *, median(power_output) OVER (PARTITION BY turbine_id, date) AS median_power FROM usable_readings
)
QUALIFY abs(robust_score) > 3.5
