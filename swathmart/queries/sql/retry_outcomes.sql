-- Failed attempts by error code, beside the attempt with the next revision number.
WITH attempts AS (
    SELECT
        workorder_id,
        revision_number::BIGINT AS revision,
        if(bool_or(status = 0), 0, min(status)) AS code,
        min(started) AS started,
        max(ended) AS ended
    FROM {{parsed_runs}}
    WHERE workorder_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    failed.code AS error_code,
    count(*) AS failed_attempts,
    count(retry.revision) AS retried,
    count(*) FILTER (retry.code = 0) AS retry_done,
    count(*) FILTER (retry.code <> 0) AS retry_failed,
    count(*) FILTER (retry.code = failed.code) AS same_error_again,
    sum(epoch_us(retry.started) - epoch_us(failed.ended)) FILTER (retry.started >= failed.ended)
        / 1e6 / count(*) FILTER (retry.started >= failed.ended) AS mean_wait_seconds
FROM attempts failed
LEFT JOIN attempts retry
    ON retry.workorder_id = failed.workorder_id AND retry.revision = failed.revision + 1
WHERE failed.code <> 0
GROUP BY ALL
