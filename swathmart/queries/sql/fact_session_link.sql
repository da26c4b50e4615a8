-- Each fact row once per session of its observation, or once without.
SELECT fact.* REPLACE (links.sess_id AS sess_id)
FROM {{fact_build}} fact
LEFT JOIN {{session_links}} links ON links.observation_id = fact.observation_id
