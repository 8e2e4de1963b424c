WITH entries AS (
    SELECT target, flow_name, CAST(timezone('UTC', event_time) AS DATE) AS date,
        CASE WHEN json_type(entry, '$.name') = 'VARCHAR' THEN entry ->> '$.name' END AS rule_name,
        CASE WHEN json_type(entry, '$.passed') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(entry ->> '$.passed' AS BIGINT) END AS passed,
        CASE WHEN json_type(entry, '$.failed') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(entry ->> '$.failed' AS BIGINT) END AS failed
    FROM (SELECT *, unnest(json_extract(details, '$.expectations[*]')) AS entry FROM flow_events)
),
days AS (
    SELECT target, flow_name, rule_name, date,
        CAST(sum(passed) AS BIGINT) AS passed, CAST(sum(failed) AS BIGINT) AS failed
    FROM entries
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT *, failed / nullif(passed + failed, 0) AS failure_rate,
    lag(failed / nullif(passed + failed, 0))
        OVER (PARTITION BY target, flow_name, rule_name ORDER BY date) AS previous_rate
FROM days
