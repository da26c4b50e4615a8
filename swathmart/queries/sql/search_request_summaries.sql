-- The summary of each valid logged search.
WITH counted AS (SELECT *, request_id AS bucket FROM {{search_matches}})
SELECT
    request_id,
    coalesce(COLUMNS('^(observation|session|datatake|rc)_count$'), 0) AS "\0",
    l0_success_count, l0_failed_count,
    coalesce(COLUMNS('^dpgs_.*'), 0) AS "\0"
FROM {{logged_searches}}
LEFT JOIN {{counts_by_bucket}} ON bucket = request_id
WHERE valid
