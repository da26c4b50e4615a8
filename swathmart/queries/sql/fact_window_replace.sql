-- The fact from the watermark on, counted by start day.
SELECT
    cmd_ssar_start_datetime::DATE AS start_day,
    count(*) AS fact_rows,
    count(DISTINCT observation_id) AS observations,
    count(*) FILTER (product_name IS NULL) AS audit_rows,
    mark
FROM {{fact_build}}, {{load_watermark}}
WHERE cmd_ssar_start_datetime >= mark
GROUP BY ALL
