-- The summary of the fact rows that came down in a session of 2025, once per such session.
WITH counted AS (
    SELECT fact.* REPLACE (links.sess_id AS sess_id), 1 AS bucket
    FROM {{fact_with_core_statuses}} fact
    JOIN {{session_links}} links ON links.observation_id = fact.observation_id
    WHERE links.sess_id LIKE 'ssid_2025%'
)
FROM {{counts_in_one_row}}
