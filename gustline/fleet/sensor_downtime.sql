SELECT turbine_id, date, coalesce(summary.reading_count, 0) AS reading_count, expected_count,
    CASE WHEN expected_count IS NOT NULL THEN greatest(expected_count - coalesce(summary.reading_count, 0), 0) END
        AS missing_count,
    CASE WHEN expected_count IS NOT NULL THEN least(coalesce(summary.reading_count, 0) / expected_count, 1) END
        AS availability
FROM (
    SELECT turbine_id, date,
        CASE WHEN interval_seconds BETWEEN 1 AND 86400 THEN CAST(86400 // interval_seconds AS BIGINT) END
            AS expected_count
    FROM turbines, (SELECT DISTINCT date FROM valid_readings)
    WHERE commissioned_on IS NULL OR date >= commissioned_on
)
LEFT JOIN daily_summaries AS summary USING (turbine_id, date)
