-- The previous dump's fact with December 2025 and January 2026 reloaded, counted by month.
WITH fresh AS (
    FROM {{fact_build}} WHERE strftime(cmd_ssar_start_datetime, '%Y-%m') IN ('2025-12', '2026-01')
),
merged AS (
    SELECT *, true AS reloaded FROM fresh
    UNION ALL
    SELECT *, false FROM {{previous_fact}} live ANTI JOIN fresh USING (observation_id)
    WHERE strftime(cmd_ssar_start_datetime, '%Y-%m') NOT IN ('2025-12', '2026-01')
)
SELECT
    strftime(cmd_ssar_start_datetime, '%Y-%m') AS month,
    count(*) AS fact_rows,
    count(DISTINCT observation_id) AS observations,
    count(*) FILTER (lower(l0_status) = 'completed') AS l0_completed_rows,
    count(*) FILTER (reloaded) AS reloaded_rows
FROM merged
GROUP BY ALL
