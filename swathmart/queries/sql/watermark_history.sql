-- Both readings of the watermark after each log entry.
WITH newest AS (
    SELECT
        entry.id,
        max(earlier.id) FILTER (earlier.last_processed_time IS NOT NULL) AS mark_run_id,
        max(earlier.id) AS success_id
    FROM etl_runs entry
    LEFT JOIN etl_runs earlier ON earlier.id <= entry.id AND earlier.status = 'SUCCESS'
    GROUP BY ALL
)
SELECT
    newest.id,
    coalesce(marked.last_processed_time, '2000-01-01') - INTERVAL 5 MINUTE AS watermark,
    mark_run_id,
    coalesce(success.last_processed_time, '2000-01-01') - INTERVAL 5 MINUTE AS strict_watermark
FROM newest
LEFT JOIN etl_runs marked ON marked.id = mark_run_id
LEFT JOIN etl_runs success ON success.id = success_id
