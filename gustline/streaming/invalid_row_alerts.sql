WITH files AS (
    SELECT _source_file, count(*) AS total_rows,
        count(*) FILTER (len(failed_fields) > 0) AS invalid_rows,
        max(_ingested_at) AS last_ingested_at
    FROM typed_raw
    GROUP BY ALL
),
failures AS (
    SELECT _source_file, field, count(*) AS failed
    FROM (SELECT _source_file, unnest(failed_fields) AS field FROM typed_raw)
    GROUP BY ALL
)
SELECT _source_file, total_rows, invalid_rows, field AS worst_field, last_ingested_at
FROM files JOIN failures USING (_source_file)
WHERE 20 * invalid_rows > total_rows
QUALIFY row_number() OVER (
    PARTITION BY _source_file
    ORDER BY failed DESC,
        list_position(['timestamp', 'turbine_id', 'wind_speed', 'wind_direction', 'power_output'], field)
) = 1
