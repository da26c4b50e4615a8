-- The one-row summary view without its refresh time.
SELECT
    count(DISTINCT observation_id) AS observation_count,
    count(DISTINCT datatake_id) AS datatake_count,
    count(DISTINCT ssar_config_id) AS rc_count,
    count(DISTINCT sess_id) AS session_count,
    count(*) FILTER (l0_completed) AS l0_success_count,
    count(*) FILTER (NOT l0_completed) AS l0_failed_count,
    count(*) FILTER (product_completed) AS dpgs_success_count,
    count(*) FILTER (NOT product_completed) AS dpgs_failed_count
FROM (
    SELECT
        *,
        l0_status = 'Completed' AS l0_completed,
        product_status = 'Completed' AS product_completed
    FROM {{fact_build}}
)
