SELECT turbine_id, gap_start, gap_end, micros / 1e6 AS gap_seconds,
    (micros + step - 1) // step - 1 AS missed_readings
FROM gaps
