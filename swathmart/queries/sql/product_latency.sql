-- Percentiles read off each group's fully sorted latencies.
WITH sorted AS (
    SELECT
        month, crid_id,
        count(*) FILTER (seconds >= 0) AS scenes,
        count(*) FILTER (seconds < 0) AS negative_scenes,
        count(*) FILTER (seconds BETWEEN 0 AND 86400) AS within_day,
        list(seconds ORDER BY seconds) FILTER (seconds >= 0) AS latencies
    FROM (
        SELECT
            strftime(scene_end_time, '%Y-%m') AS month,
            crid_id,
            (epoch_us(gen_time) - epoch_us(scene_end_time)) / 1e6 AS seconds
        FROM scene
    )
    WHERE seconds IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (latencies),
    latencies[(scenes * 50 + 99) // 100] AS p50_seconds,
    latencies[(scenes * 90 + 99) // 100] AS p90_seconds,
    latencies[(scenes * 99 + 99) // 100] AS p99_seconds
FROM sorted
