-- The requested page of each valid logged search.
SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id
        ORDER BY
            cmd_ssar_start_datetime DESC, observation_id, product_name, track, frame,
            product_workorder_id, product_status
    ) AS row_no,
    cmd_ssar_start_datetime, observation_id, product_name, track, frame,
    product_workorder_id, product_status
FROM {{search_matches}}
QUALIFY (row_no - 1) // 50 + 1 = page
