-- The distinct pairs of a session and an observation id.
SELECT DISTINCT sess_id, replace(refobs_id, 'oid_', '') AS observation_id
FROM session_observation
WHERE sess_id IS NOT NULL AND refobs_id IS NOT NULL
