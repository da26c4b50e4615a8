-- The whole fact, each product and the audit rows.
SELECT
    if(grouping(product_name) = 1, 'ALL', coalesce(product_name, 'AUDIT')) AS scope,
    count(*) AS fact_rows,
    count(DISTINCT observation_id) AS observations,
    count(wkt_polygon) AS polygon_rows,
    min(cmd_ssar_start_datetime) AS first_start,
    max(cmd_ssar_start_datetime) AS last_start
FROM {{fact_build}}
GROUP BY ROLLUP (product_name)
