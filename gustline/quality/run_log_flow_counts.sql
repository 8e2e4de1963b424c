SELECT target, run_id, flow_name, count(*) AS event_count,
    CAST(coalesce(sum(rows_in), 0) AS BIGINT) AS input_rows,
    CAST(coalesce(sum(rows_out), 0) AS BIGINT) AS output_rows,
    count(*) FILTER (status = 'FAILED') AS failed_batches,
    last(status ORDER BY event_time, event_id) FILTER (status IS NOT NULL) AS last_status,
    (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_seconds
FROM (
    SELECT *,
        CASE WHEN json_type(details, '$.status') = 'VARCHAR' THEN details ->> '$.status' END AS status,
        CASE WHEN json_type(details, '$.input_rows') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(details ->> '$.input_rows' AS BIGINT) END AS rows_in,
        CASE WHEN json_type(details, '$.output_rows') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(details ->> '$.output_rows' AS BIGINT) END AS rows_out
    FROM flow_events
)
GROUP BY target, run_id, flow_name
