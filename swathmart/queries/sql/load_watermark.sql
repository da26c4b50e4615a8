-- The newest successful mark of the run log, less five minutes.
SELECT
    coalesce(arg_max(last_processed_time, id), TIMESTAMP '2000-01-01') - INTERVAL 5 MINUTE AS mark
FROM etl_runs
WHERE status = 'SUCCESS' AND last_processed_time IS NOT NULL
