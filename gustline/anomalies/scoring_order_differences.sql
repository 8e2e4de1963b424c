SELECT turbine_id, timestamp, power_output, deviation_sigmas AS sigmas_bounds_last,
    CASE
        WHEN count(power_output) OVER day < 2 THEN NULL
        WHEN NOT bool_and(isfinite(power_output)) OVER day THEN CAST('NaN' AS DOUBLE)
        WHEN min(power_output) OVER day < max(power_output) OVER day
            THEN (power_output - avg(power_output) OVER day) / stddev_samp(power_output) OVER day
    END AS sigmas_bounds_first,
    CASE WHEN is_anomaly THEN 'bounds_last' ELSE 'bounds_first' END AS flagged_by
FROM validated
WINDOW day AS (PARTITION BY turbine_id, date)
QUALIFY is_anomaly <> coalesce(abs(sigmas_bounds_first) > 2, false)
