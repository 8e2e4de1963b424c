WITH marked AS (
    SELECT group_id, turbine_id, gap_start, gap_end,
        gap_start < max(gap_end) OVER (
            PARTITION BY group_id ORDER BY gap_start, turbine_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS joins_in,
        (
            SELECT count(*) FROM gaps AS other
            WHERE other.group_id = own.group_id AND other.gap_start <= own.gap_start AND own.gap_start < other.gap_end
        ) AS open_gaps
    FROM gaps AS own
    WHERE group_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (joins_in IS NOT TRUE) OVER (PARTITION BY group_id ORDER BY gap_start) AS incident
    FROM marked
)
SELECT group_id, min(gap_start) AS started_at, max(gap_end) AS ended_at, count(*) AS gap_count,
    count(DISTINCT turbine_id) AS turbine_count, max(open_gaps) AS peak_turbines
FROM numbered
GROUP BY group_id, incident
