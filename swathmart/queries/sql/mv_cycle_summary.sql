-- The fact per orbit cycle.
SELECT
    cycle_no,
    count(DISTINCT observation_id) AS observations,
    count(DISTINCT datatake_id) AS datatakes,
    count(*) FILTER (l0_status = 'Completed') AS l0_completed,
    min(cmd_ssar_start_datetime) AS cycle_start,
    max(cmd_ssar_start_datetime) AS cycle_end
FROM {{fact_build}}
WHERE cycle_no IS NOT NULL
GROUP BY ALL
