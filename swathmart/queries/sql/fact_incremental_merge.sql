-- Fresh rows from the watermark on, and the older live rows of all other observations.
WITH fresh AS (FROM {{fact_build}} WHERE cmd_ssar_start_datetime >= {{load_watermark}})
FROM fresh
UNION ALL
FROM {{previous_fact}} live ANTI JOIN fresh USING (observation_id)
WHERE cmd_ssar_start_datetime < {{load_watermark}}
