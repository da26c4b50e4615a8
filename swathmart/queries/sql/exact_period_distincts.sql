-- The true counts that the daily sketches estimate.
SELECT
    period_type, label,
    count(*) AS fact_rows,
    count(DISTINCT observation_id) AS observations,
    count(DISTINCT datatake_id) AS datatakes,
    count(DISTINCT (observation_id, track, frame)) AS units
FROM {{fact_by_period}}
WHERE period_type <> 'daily'
GROUP BY ALL
