-- Each work order beside the first scene and product that name it.
SELECT
    workorder_id, last_revision, attempts, run_state,
    id AS scene_id,
    product_name,
    gen_status AS scene_status,
    CASE
        WHEN id IS NULL THEN 'unknown_order'
        WHEN (run_state = 'done') = (lower(gen_status) IS NOT DISTINCT FROM 'completed')
            THEN 'agree'
        ELSE 'conflict'
    END AS verdict
FROM {{work_order_states}}
LEFT JOIN {{scene_products}} USING (workorder_id)
QUALIFY row_number() OVER (PARTITION BY workorder_id ORDER BY id, product_name) = 1
