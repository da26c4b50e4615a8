-- Current rows of the ids touched since the previous dump, and that dump's rows of all others.
WITH mark AS (
    SELECT coalesce(max(modified_date) - INTERVAL 5 MINUTE, '-infinity') FROM cop_observation_prev
),
touched AS (
    SELECT observation_id FROM scene WHERE parsed_at >= (FROM mark)
    UNION SELECT replace(refobs_id, 'oid_', '') FROM cop_observation
    WHERE modified_date >= (FROM mark)
),
earlier_scenes AS (FROM scene WHERE parsed_at < (FROM mark)),
live AS (WITH scene AS (FROM earlier_scenes) FROM {{previous_fact}})
FROM live ANTI JOIN touched USING (observation_id)
UNION ALL
FROM {{fact_build}} fresh SEMI JOIN touched USING (observation_id)
