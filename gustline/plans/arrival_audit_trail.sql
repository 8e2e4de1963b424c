WITH lines AS (
    SELECT file_path, line_no, line_text
    FROM (
        SELECT file_path, len(pieces) AS last_no,
            unnest(pieces) AS line_text, generate_subscripts(pieces, 1) AS line_no
        FROM (
            SELECT file_path,
                regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS pieces
            FROM csv_files
        )
    )
    WHERE line_no < last_no OR line_text <> ''
),
numbered AS (
    SELECT *, regexp_matches(line_text, '\S') AS has_text,
        count(*) FILTER (has_text) OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS record_no
    FROM lines
)
SELECT file_path, line_no, line_text,
    CASE
        WHEN NOT has_text THEN 'blank'
        WHEN numbered.record_no = 0 THEN 'header'
        WHEN typed._source_file IS NULL THEN 'refused'
        WHEN len(failed_fields) > 0 THEN 'quarantined'
        WHEN null_fields <> '' THEN 'missing_only'
        ELSE 'cleansed'
    END AS outcome
FROM numbered
LEFT JOIN (FROM typed_text WHERE from_file) AS typed
    ON typed._source_file = file_path AND typed.record_no = numbered.record_no
UNION ALL
SELECT file_path, 0, NULL, 'empty' FROM csv_files ANTI JOIN lines USING (file_path)
