-- The fact by year, with the years before 2025 in the archive.
SELECT
    if(year(cmd_ssar_start_datetime) < 2025, 'archive', 'live') AS tier,
    year(cmd_ssar_start_datetime)::INTEGER AS start_year,
    count(*) AS fact_rows,
    count(DISTINCT observation_id) AS observations,
    min(cmd_ssar_start_datetime) AS first_start,
    max(cmd_ssar_start_datetime) AS last_start
FROM {{fact_build}}
GROUP BY ALL
