-- One sweep per machine over all starts and ends of its attempts.
WITH attempts AS (
    SELECT DISTINCT workorder_id, revision_number, nodename, started, ended
    FROM {{parsed_runs}}
    WHERE nodename IS NOT NULL AND ended > started
),
levels AS (
    SELECT
        nodename, instant,
        sum(sum(change)) OVER sweep AS running,
        epoch_us(lead(instant) OVER sweep) - epoch_us(instant) AS microseconds
    FROM (
        SELECT nodename, unnest([started, ended]) AS instant, unnest([1, -1]) AS change
        FROM attempts
    )
    GROUP BY nodename, instant
    WINDOW sweep AS (PARTITION BY nodename ORDER BY instant)
),
totals AS (
    SELECT
        nodename,
        count(*) AS attempts,
        sum(epoch_us(ended) - epoch_us(started)) / 1e6 AS work_seconds
    FROM attempts
    GROUP BY nodename
)
SELECT
    nodename, attempts,
    max(running)::BIGINT AS peak_running,
    first(instant ORDER BY running DESC, instant) AS peak_at,
    work_seconds,
    sum(microseconds) FILTER (running > 0) / 1e6 AS busy_seconds
FROM levels
JOIN totals USING (nodename)
GROUP BY ALL
