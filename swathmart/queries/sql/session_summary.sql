-- What each session of 2025 brought down.
SELECT
    sess_id,
    count(DISTINCT f.observation_id) AS observations,
    count(DISTINCT datatake_id) AS datatakes,
    count(DISTINCT (f.observation_id, f.track, f.frame)) AS units,
    count(DISTINCT (f.observation_id, f.track, f.frame)) FILTER (succeeded) AS succeeded_units,
    min(cmd_ssar_start_datetime) AS first_start,
    max(cmd_ssar_start_datetime) AS last_start
FROM {{fact_session_link}} f
JOIN {{unit_status_pivot}} u ON u.observation_id = f.observation_id
    AND u.track IS NOT DISTINCT FROM f.track
    AND u.frame IS NOT DISTINCT FROM f.frame
WHERE sess_id LIKE 'ssid_2025%'
GROUP BY sess_id
