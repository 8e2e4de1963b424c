-- Subqueries that the definitions of the jobs share. Dates are UTC dates.
WITH
dated_readings AS (
    SELECT *,
        CAST(timezone('UTC', timestamp) AS DATE) AS date,
        CAST(timezone('UTC', _ingested_at) AS DATE) AS ingest_date,
        ingest_date - date > 1 AS is_late,
        wind_direction BETWEEN 0 AND 360 AND wind_speed >= 0 AND power_output >= 0 AS in_bounds
    FROM typed_readings
),
kept_readings AS (
    FROM dated_readings
    QUALIFY row_number() OVER (
        PARTITION BY turbine_id, timestamp
        ORDER BY in_bounds DESC, wind_speed, wind_direction, power_output, _ingested_at, _source_file
    ) = 1
),
valid_readings AS (FROM kept_readings WHERE in_bounds),
usable_readings AS (
    FROM dated_readings
    WHERE in_bounds AND isfinite(wind_speed) AND isfinite(power_output)
    QUALIFY row_number() OVER (
        PARTITION BY turbine_id, timestamp ORDER BY wind_speed, wind_direction, power_output
    ) = 1
),
scored_readings AS (
    SELECT *,
        avg(power_output) OVER day AS mean_power_output,
        CASE
            WHEN count(*) OVER day = 1 THEN NULL
            WHEN NOT bool_and(isfinite(power_output)) OVER day THEN CAST('NaN' AS DOUBLE)
            WHEN min(power_output) OVER day = max(power_output) OVER day THEN 0
            ELSE stddev_samp(power_output) OVER day
        END AS sigma,
        (power_output - mean_power_output) / nullif(sigma, 0) AS deviation_sigmas,
        coalesce(abs(deviation_sigmas) > 2, false) AS is_anomaly
    FROM kept_readings
    WINDOW day AS (PARTITION BY turbine_id, date)
),
validated AS (FROM scored_readings WHERE in_bounds),
daily_summaries AS (
    SELECT turbine_id, date,
        min(power_output) AS min_power_output,
        max(power_output) AS max_power_output,
        avg(power_output) AS avg_power_output,
        avg(wind_speed) AS avg_wind_speed,
        avg(wind_direction) AS avg_wind_direction,
        count(*) AS reading_count
    FROM valid_readings
    GROUP BY ALL
),
rated_turbines AS (FROM turbines WHERE rated_power > 0 AND isfinite(rated_power)),
gaps AS (
    SELECT *, epoch_us(gap_end) - epoch_us(gap_start) AS micros
    FROM (
        SELECT turbine_id, group_id, wind_speed, wind_direction, power_output,
            interval_seconds * CAST(1000000 AS BIGINT) AS step,
            timestamp AS gap_start,
            lead(timestamp) OVER in_order AS gap_end,
            lead(wind_speed) OVER in_order AS next_speed,
            lead(power_output) OVER in_order AS next_power
        FROM usable_readings JOIN turbines USING (turbine_id)
        WHERE interval_seconds > 0
        WINDOW in_order AS (PARTITION BY turbine_id ORDER BY timestamp)
    )
    WHERE 2 * micros > 3 * step
),
-- The lines of the archived files that are not blank; the header has record_no 0.
file_lines AS (
    SELECT file_path, landed_at,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS record_no,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"|$)|[^,]*)', 1),
            lambda field: CASE
                WHEN field LIKE '"%' THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                ELSE field
            END
        ) AS fields
    FROM (
        SELECT file_path, landed_at,
            unnest(regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')) AS line,
            generate_subscripts(regexp_split_to_array(content, '\n'), 1) AS line_no
        FROM csv_files
    )
    WHERE regexp_matches(line, '\S')
),
file_headers AS (SELECT file_path, landed_at, fields AS header FROM file_lines WHERE record_no = 0),
file_records AS (
    SELECT file_path, record_no, header, fields,
        header = ['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output'] AS accepted
    FROM file_lines JOIN file_headers USING (file_path)
    WHERE record_no > 0
),
landed_records AS (
    SELECT
        nullif(fields[1], '') AS timestamp,
        nullif(fields[2], '') AS turbine_id,
        nullif(fields[3], '') AS wind_speed,
        nullif(fields[4], '') AS wind_direction,
        nullif(fields[5], '') AS power_output,
        file_path AS _source_file,
        record_no
    FROM file_records
    WHERE accepted
),
-- Text records of both origins, so that the strict casts are stated once.
typed_text AS NOT MATERIALIZED (
    SELECT *,
        CASE
            WHEN regexp_full_match(trim(timestamp), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?')
                THEN timezone('UTC', TRY_CAST(trim(timestamp) AS TIMESTAMP))
            WHEN regexp_full_match(trim(timestamp), '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN TRY_CAST(trim(timestamp) AS TIMESTAMPTZ)
        END AS timestamp_typed,
        TRY_CAST(regexp_extract(turbine_id, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS turbine_id_typed,
        TRY_CAST(regexp_replace(wind_speed, '[_\r]', '?') AS DOUBLE) AS wind_speed_typed,
        TRY_CAST(regexp_extract(wind_direction, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS wind_direction_typed,
        TRY_CAST(regexp_replace(power_output, '[_\r]', '?') AS DOUBLE) AS power_output_typed,
        list_filter([
            CASE WHEN timestamp IS NOT NULL AND timestamp_typed IS NULL THEN 'timestamp' END,
            CASE WHEN turbine_id IS NOT NULL AND turbine_id_typed IS NULL THEN 'turbine_id' END,
            CASE WHEN wind_speed IS NOT NULL AND wind_speed_typed IS NULL THEN 'wind_speed' END,
            CASE WHEN wind_direction IS NOT NULL AND wind_direction_typed IS NULL THEN 'wind_direction' END,
            CASE WHEN power_output IS NOT NULL AND power_output_typed IS NULL THEN 'power_output' END
        ], lambda name: name IS NOT NULL) AS failed_fields,
        concat_ws(',',
            CASE WHEN timestamp_typed IS NULL THEN 'timestamp' END,
            CASE WHEN turbine_id_typed IS NULL THEN 'turbine_id' END,
            CASE WHEN wind_speed_typed IS NULL THEN 'wind_speed' END,
            CASE WHEN wind_direction_typed IS NULL THEN 'wind_direction' END,
            CASE WHEN power_output_typed IS NULL THEN 'power_output' END
        ) AS null_fields
    FROM (
        SELECT false AS from_file, * FROM raw_readings
        UNION ALL BY NAME
        SELECT true AS from_file, * FROM landed_records
    )
),
typed_raw AS (
    SELECT *, CAST(timezone('UTC', _ingested_at) AS DATE) AS ingest_date FROM typed_text WHERE NOT from_file
),
cleansed_text AS NOT MATERIALIZED (
    SELECT timestamp_typed AS timestamp, turbine_id_typed AS turbine_id,
        wind_speed_typed AS wind_speed, wind_direction_typed AS wind_direction,
        power_output_typed AS power_output, _ingested_at, _source_file, from_file,
        CAST(timezone('UTC', timestamp_typed) AS DATE) AS date,
        wind_direction_typed BETWEEN 0 AND 360 AND wind_speed_typed >= 0 AND power_output_typed >= 0 AS in_bounds
    FROM typed_text
    WHERE null_fields = ''
),
cleansed_raw AS (FROM cleansed_text WHERE NOT from_file),
kept_text AS NOT MATERIALIZED (
    FROM cleansed_text
    QUALIFY row_number() OVER (
        PARTITION BY from_file, turbine_id, timestamp
        ORDER BY in_bounds DESC, wind_speed, wind_direction, power_output
    ) = 1
),
kept_raw AS (FROM kept_text WHERE NOT from_file),
text_summaries AS NOT MATERIALIZED (
    SELECT from_file, turbine_id, date,
        min(power_output) AS min_power_output,
        max(power_output) AS max_power_output,
        avg(power_output) AS avg_power_output,
        avg(wind_speed) AS avg_wind_speed,
        avg(wind_direction) AS avg_wind_direction,
        count(*) AS reading_count
    FROM kept_text
    WHERE in_bounds
    GROUP BY ALL
),
flow_events AS (
    SELECT DISTINCT event_id, run_id, target, event_time, flow_name,
        CASE WHEN json_valid(details) THEN details END AS details
    FROM run_events
    WHERE event_type = 'flow_progress' AND flow_name IS NOT NULL
)
