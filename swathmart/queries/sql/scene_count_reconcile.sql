-- Catalogue rows whose scenes don't match their declared number.
WITH counted AS (
    SELECT
        refobs_id, lob_status, num_scenes,
        count(s.id) AS scene_rows,
        count(DISTINCT (track, frame))
            FILTER (track IS NOT NULL AND frame IS NOT NULL) AS framed_scenes
    FROM cop_observation o
    LEFT JOIN scene s ON s.observation_id = replace(refobs_id, 'oid_', '')
    GROUP BY o.id, refobs_id, lob_status, num_scenes
)
SELECT *, CASE
    WHEN scene_rows = 0 THEN 'no_scenes'
    WHEN num_scenes IS NULL THEN 'undeclared'
    WHEN framed_scenes < num_scenes THEN 'short'
    WHEN framed_scenes > num_scenes THEN 'surplus'
END AS state
FROM counted
WHERE state IS NOT NULL
