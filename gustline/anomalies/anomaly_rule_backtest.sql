WITH judged AS (
    SELECT deviation_sigmas, faulty
    FROM validated
    LEFT JOIN (SELECT turbine_id, timestamp, bool_or(fault_found) AS faulty FROM reading_checks GROUP BY ALL)
        USING (turbine_id, timestamp)
)
SELECT *, caught / nullif(caught + false_alarms, 0) AS precision, caught / nullif(caught + missed, 0) AS recall
FROM (
    SELECT threshold,
        count(*) FILTER (flagged) AS flagged_count,
        count(*) FILTER (flagged AND faulty) AS caught,
        count(*) FILTER (flagged AND NOT faulty) AS false_alarms,
        count(*) FILTER (faulty AND NOT flagged) AS missed
    FROM (
        SELECT *, coalesce(abs(deviation_sigmas) > threshold + 1e-9, false) AS flagged
        FROM (SELECT halves / 2 AS threshold FROM range(3, 9) AS steps(halves)) LEFT JOIN judged ON true
    )
    GROUP BY ALL
)
