-- The summary counts per `bucket` of `counted`, which the including statement defines.
WITH judged AS (
    SELECT
        *,
        (observation_id, track, frame) AS unit,
        coalesce(
            max(rslc) OVER same_unit = 'completed'
            AND max(gslc) OVER same_unit = 'completed'
            AND max(gcov) OVER same_unit = 'completed',
            false
        ) AS succeeded
    FROM counted
    WINDOW same_unit AS (PARTITION BY bucket, observation_id, track, frame)
)
SELECT
    bucket,
    count(DISTINCT unit) AS observation_count,
    count(DISTINCT sess_id) AS session_count,
    count(DISTINCT datatake_id) AS datatake_count,
    count(DISTINCT (unit, ssar_config_id)) FILTER (ssar_config_id IS NOT NULL) AS rc_count,
    count(*) FILTER (lower(l0_status) = 'completed') AS l0_success_count,
    count(*) FILTER (lower(l0_status) = 'not completed') AS l0_failed_count,
    count(DISTINCT unit) FILTER (succeeded) AS dpgs_success_count,
    count(DISTINCT unit) FILTER (NOT succeeded) AS dpgs_failed_count
FROM judged
GROUP BY bucket
