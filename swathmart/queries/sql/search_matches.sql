-- Every pair of a valid logged search and a fact row that it matches.
WITH searches AS MATERIALIZED (FROM {{logged_searches}} WHERE valid)
SELECT request_id, page, fact.*
FROM searches, {{fact_with_core_statuses}} fact
WHERE session_id IS NULL
    AND (since IS NULL OR cmd_ssar_start_datetime >= since)
    AND (until IS NULL OR cmd_ssar_end_datetime <= until)
    AND (id_pattern IS NULL OR observation_id LIKE id_pattern ESCAPE '\')
    AND (order_pattern IS NULL OR masterwork_order_id LIKE order_pattern ESCAPE '\')
    AND (config IS NULL OR ssar_config_id = config)
    AND (status IS NULL OR lower(l0_status) = status)
    AND (cycle IS NULL OR cycle_no = cycle)
