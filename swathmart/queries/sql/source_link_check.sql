-- Each table's observation ids against the catalogue's.
WITH catalogue AS (
    SELECT replace(refobs_id, 'oid_', '') AS clean_id, count(*) AS entries
    FROM cop_observation
    GROUP BY ALL
),
named AS (
    SELECT 'scene' AS table_name, observation_id AS clean_id FROM scene
    UNION ALL SELECT 'session_observation', replace(refobs_id, 'oid_', '') FROM session_observation
    UNION ALL SELECT 'observation_plan', replace(refobs_id, 'oid_', '') FROM observation_plan
    UNION ALL SELECT 'cop_imaging_details', replace(refobs_id, 'oid_', '') FROM cop_imaging_details
    UNION ALL SELECT 'corner_reflector', replace(refobs_id, 'oid_', '') FROM corner_reflector
)
SELECT
    table_name,
    count(named.table_name) AS total_rows,
    count(named.table_name) FILTER (clean_id IS NULL) AS null_rows,
    count(clean_id) FILTER (entries IS NULL) AS orphan_rows,
    count(DISTINCT clean_id) FILTER (entries IS NULL) AS orphan_ids,
    count(*) FILTER (entries > 1) AS ambiguous_rows,
    (SELECT count(*) FROM catalogue) - count(DISTINCT clean_id) FILTER (entries > 0)
        AS unreferenced_ids
FROM unnest([
    'scene', 'session_observation', 'observation_plan', 'cop_imaging_details', 'corner_reflector'
]) tables (table_name)
LEFT JOIN named USING (table_name)
LEFT JOIN catalogue USING (clean_id)
GROUP BY table_name
