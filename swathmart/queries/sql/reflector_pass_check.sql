-- Each predicted pass tested against the outlines of its own observation.
WITH passes AS (
    SELECT
        cr_name,
        replace(refobs_id, 'oid_', '') AS clean_id,
        count(*) AS predictions,
        arg_max(longitude, id)::DOUBLE AS lon,
        arg_max(latitude, id)::DOUBLE AS y
    FROM corner_reflector
    GROUP BY ALL
),
pairs AS (
    SELECT passes.*, id, lons, lats
    FROM passes
    LEFT JOIN {{scene_outlines}} ON observation_id = clean_id
)
SELECT
    cr_name,
    clean_id AS observation_id,
    pairs.predictions,
    count(id) AS scenes,
    count(covered.y) AS covering_scenes,
    if(covering_scenes > 0, 'imaged', if(scenes > 0, 'missed', 'no_scenes')) AS outcome
FROM pairs
LEFT JOIN {{covered_sites}} covered USING (cr_name, clean_id, id)
GROUP BY cr_name, clean_id, pairs.predictions
