-- The merged fact against the rebuilt one, as multisets of whole rows.
WITH merged AS (FROM {{fact_incremental_merge}}),
rebuilt AS (FROM {{fact_build}}),
tagged AS (
    SELECT observation_id, 'merged' AS side FROM merged
    UNION ALL SELECT observation_id, 'rebuilt' FROM rebuilt
    UNION ALL SELECT observation_id, 'only merged' FROM (FROM merged EXCEPT ALL FROM rebuilt)
    UNION ALL SELECT observation_id, 'only rebuilt' FROM (FROM rebuilt EXCEPT ALL FROM merged)
),
counted AS (
    SELECT
        observation_id,
        count(*) FILTER (side = 'merged') AS merged_rows,
        count(*) FILTER (side = 'rebuilt') AS rebuilt_rows,
        count(*) FILTER (side = 'only merged') AS only_merged,
        count(*) FILTER (side = 'only rebuilt') AS only_rebuilt
    FROM tagged
    GROUP BY observation_id
)
SELECT
    observation_id,
    if(merged_rows = 0, 'missing', if(rebuilt_rows = 0, 'left_over', 'changed')) AS kind,
    merged_rows, rebuilt_rows, only_merged, only_rebuilt
FROM counted
WHERE only_merged + only_rebuilt > 0
