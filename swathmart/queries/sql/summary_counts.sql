-- The summary of the rows from 2025 to mid-2026.
WITH counted AS (
    SELECT *, 1 AS bucket
    FROM {{fact_with_core_statuses}}
    WHERE cmd_ssar_start_datetime >= TIMESTAMP '2025-01-01'
        AND cmd_ssar_end_datetime <= '2026-06-30 00:00'
)
FROM {{counts_in_one_row}}
