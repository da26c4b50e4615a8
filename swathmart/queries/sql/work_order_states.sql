-- Each work order's latest revision, its state, and the span of all its attempts.
SELECT
    workorder_id, last_revision,
    count(DISTINCT revision_number) AS attempts,
    CASE
        WHEN bool_or(status = 0) FILTER (revision_number = last_revision) THEN 'done'
        WHEN count(status) FILTER (revision_number = last_revision) > 0 THEN 'failed'
        ELSE 'running'
    END AS run_state,
    min(started) AS first_start,
    max(ended) AS last_end
FROM (
    SELECT *, max(revision_number) OVER (PARTITION BY workorder_id) AS last_revision
    FROM {{parsed_runs}}
)
WHERE workorder_id IS NOT NULL
GROUP BY workorder_id, last_revision
