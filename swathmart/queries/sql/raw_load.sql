-- Rows and nulls per column of every staged table.
SELECT 'session_observation_mysql' AS staged_table, column_name, row_count, null_count
FROM (WITH staged AS (FROM session_observation) FROM {{staged_nulls}})
UNION ALL
SELECT 'observation_plan_mysql', column_name, row_count, null_count
FROM (WITH staged AS (FROM observation_plan) FROM {{staged_nulls}})
UNION ALL
SELECT 'product_run_mysql', column_name, row_count, null_count
FROM (WITH staged AS (FROM product_run) FROM {{staged_nulls}})
UNION ALL
SELECT 'cop_observation_mysql', column_name, row_count, null_count
FROM (WITH staged AS (FROM cop_observation_prev) FROM {{staged_nulls}})
UNION ALL
SELECT 'cop_observation_mariadb', column_name, row_count, null_count
FROM (WITH staged AS (FROM cop_observation) FROM {{staged_nulls}})
UNION ALL
SELECT 'scene_mariadb', column_name, row_count, null_count
FROM (WITH staged AS (FROM scene) FROM {{staged_nulls}})
UNION ALL
SELECT 'cop_imaging_details_mariadb', column_name, row_count, null_count
FROM (WITH staged AS (FROM cop_imaging_details) FROM {{staged_nulls}})
UNION ALL
SELECT 'corner_reflector_mariadb', column_name, row_count, null_count
FROM (WITH staged AS (FROM corner_reflector) FROM {{staged_nulls}})
UNION ALL
SELECT 'processed_files_mariadb', column_name, row_count, null_count
FROM (WITH staged AS (FROM processed_files) FROM {{staged_nulls}})
