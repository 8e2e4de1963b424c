WITH garbled AS (
    SELECT _source_file FROM typed_raw
    GROUP BY ALL HAVING 20 * count(*) FILTER (len(failed_fields) > 0) > count(*)
),
afterwards AS (
    SELECT turbine_id, date, count(*) AS reading_count, avg(power_output) AS avg_power_output
    FROM (
        FROM cleansed_raw ANTI JOIN garbled USING (_source_file)
        WHERE in_bounds
        QUALIFY row_number() OVER (
            PARTITION BY turbine_id, timestamp ORDER BY wind_speed, wind_direction, power_output
        ) = 1
    )
    GROUP BY ALL
)
SELECT turbine_id, date, first.reading_count AS previous_count, first.avg_power_output AS previous_avg_power,
    coalesce(afterwards.reading_count, 0) AS reading_count, afterwards.avg_power_output
FROM text_summaries AS first LEFT JOIN afterwards USING (turbine_id, date)
WHERE NOT from_file
