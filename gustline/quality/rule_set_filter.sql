WITH verdicts AS (
    SELECT rule_set, rule_id, rule_name, _source_file, row_no,
        CASE field_name
            WHEN 'wind_speed' THEN wind_speed_typed
            WHEN 'wind_direction' THEN wind_direction_typed
            WHEN 'power_output' THEN power_output_typed
        END AS value,
        value IS NOT NULL AND coalesce(value >= min_value, true) AND coalesce(value <= max_value, true) AS holds
    FROM (SELECT *, row_number() OVER () AS row_no FROM typed_raw), quality_rules
),
counts AS (
    SELECT rule_set, _source_file, count(DISTINCT row_no) AS rows_in,
        count(DISTINCT row_no) FILTER (NOT holds) AS rows_dropped
    FROM verdicts
    GROUP BY ALL
),
broken AS (
    SELECT rule_set, _source_file, string_agg(rule_name, ',' ORDER BY rule_id) AS names
    FROM (SELECT DISTINCT rule_set, _source_file, rule_id, rule_name FROM verdicts WHERE NOT holds)
    GROUP BY ALL
)
SELECT rule_set, _source_file, rows_in, rows_in - rows_dropped AS rows_kept, rows_dropped,
    coalesce(names, '') AS broken_rules
FROM counts LEFT JOIN broken USING (rule_set, _source_file)
