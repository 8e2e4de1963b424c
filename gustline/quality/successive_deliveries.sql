WITH senders AS (
    SELECT file_path AS _source_file,
        regexp_replace(regexp_extract(file_path, '[^/]*$'), '_retry\.csv$', '.csv') AS file_name,
        row_number() OVER (PARTITION BY file_name ORDER BY landed_at, file_path) AS delivery_no
    FROM csv_files
),
versions AS (
    SELECT file_name, delivery_no, turbine_id_typed, timestamp_typed,
        list_sort(list(DISTINCT [wind_speed_typed, wind_direction_typed, power_output_typed])) AS said
    FROM typed_text JOIN senders USING (_source_file)
    WHERE from_file AND null_fields = ''
    GROUP BY ALL
),
neighbours AS (
    SELECT file_name, delivery_no,
        lag(delivery_no) OVER in_order AS previous_no, lag(count(*)) OVER in_order AS previous_keys
    FROM versions
    GROUP BY file_name, delivery_no
    WINDOW in_order AS (PARTITION BY file_name ORDER BY delivery_no)
)
SELECT file_name, delivery_no, previous_no,
    count(*) FILTER (said = said_before) AS unchanged,
    count(*) FILTER (said <> said_before) AS revised,
    count(*) - count(said_before) AS added,
    min(previous_keys) - count(said_before) AS dropped,
    CASE
        WHEN unchanged + revised = 0 THEN 'new_data'
        WHEN revised > 0 THEN 'correction'
        WHEN added + dropped = 0 THEN 'repeat'
        WHEN dropped = 0 THEN 'extension'
        WHEN added = 0 THEN 'truncation'
        ELSE 'overlap'
    END AS kind
FROM neighbours
JOIN versions USING (file_name, delivery_no)
LEFT JOIN versions AS earlier(file_name, previous_no, turbine_id_typed, timestamp_typed, said_before)
    USING (file_name, previous_no, turbine_id_typed, timestamp_typed)
WHERE previous_no IS NOT NULL
GROUP BY file_name, delivery_no, previous_no
