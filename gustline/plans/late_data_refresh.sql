SELECT * FROM daily_summaries
JOIN (
    SELECT turbine_id, date,
        count(DISTINCT timestamp) FILTER (in_bounds AND NOT is_late) AS previous_count,
        bool_or(is_late) AS had_late_rows
    FROM dated_readings
    GROUP BY ALL
) USING (turbine_id, date)
