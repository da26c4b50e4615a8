-- Page 3 of the completed rows under master work orders MW2*, from 2025 to mid-2026.
SELECT
    row_number() OVER (ORDER BY place) AS row_no,
    * EXCLUDE (place),
    count(*) OVER () AS total_rows,
    ceil(count(*) OVER () / 50)::BIGINT AS total_pages
FROM {{sorted_fact}}
WHERE cmd_ssar_start_datetime >= TIMESTAMP '2025-01-01'
    AND cmd_ssar_end_datetime <= '2026-06-30 23:59'
    AND lower(l0_status) = 'completed'
    AND masterwork_order_id LIKE 'MW2%'
QUALIFY row_no BETWEEN 101 AND 150
