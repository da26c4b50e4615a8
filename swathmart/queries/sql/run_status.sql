-- The newest entry of the run log, with its time in Indian Standard Time.
SELECT
    if(id IS NULL, 'NEVER_RUN', status) AS status,
    phase,
    strftime(coalesce(end_time, start_time) + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S')
        AS display_time,
    rows_processed,
    error_message AS error
FROM (SELECT 1)
LEFT JOIN etl_runs ON true
ORDER BY id DESC
LIMIT 1
