-- The cube over start year, configuration and product.
SELECT
    grouping(start_year, ssar_config_id, product_name)::INTEGER AS rolled_up,
    start_year, ssar_config_id, product_name,
    count(*) AS fact_rows,
    count(*) FILTER (lower(product_status) = 'completed') AS completed_rows,
    count(DISTINCT observation_id) AS observations
FROM (SELECT *, year(cmd_ssar_start_datetime)::INTEGER AS start_year FROM {{fact_build}})
GROUP BY CUBE (start_year, ssar_config_id, product_name)
HAVING count(*) > 0
