FROM (
    SELECT timestamp_typed AS timestamp,
        coalesce(turbine_id_typed,
            TRY_CAST(regexp_extract(trim(turbine_id), '^([+-]?\d+) *\.0$', 1) AS INTEGER)) AS turbine_id,
        coalesce(wind_speed_typed,
            TRY_CAST(translate(regexp_replace(trim(wind_speed), ' m/s$', ''), ',_', '.?') AS DOUBLE)) AS wind_speed,
        coalesce(wind_direction_typed,
            TRY_CAST(regexp_extract(trim(wind_direction), '^([+-]?\d+) *(\.0)?°?$', 1) AS INTEGER)) AS wind_direction,
        coalesce(power_output_typed,
            TRY_CAST(translate(regexp_replace(trim(power_output), ' MW$', ''), ',_', '.?') AS DOUBLE)) AS power_output,
        _ingested_at, _source_file, array_to_string(failed_fields, ',') AS repaired_fields
    FROM typed_raw
    WHERE len(failed_fields) > 0
)
WHERE COLUMNS(*) IS NOT NULL
