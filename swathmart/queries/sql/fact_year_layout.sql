-- Rows per start year, and those that a time search and an id lookup find.
SELECT
    year(cmd_ssar_start_datetime)::INTEGER AS start_year,
    count(*) AS fact_rows,
    min(cmd_ssar_start_datetime) AS first_start,
    max(cmd_ssar_start_datetime) AS last_start,
    count(*) FILTER (cmd_ssar_start_datetime >= TIMESTAMP '2025-10-01') AS rows_since,
    count(*) FILTER (observation_id = '202506900999999') AS lookup_rows
FROM {{fact_build}}
GROUP BY ALL
