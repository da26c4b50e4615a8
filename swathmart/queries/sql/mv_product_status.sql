-- Rows and observations per product and stored status.
SELECT
    product_name, product_status,
    count(*) AS count,
    count(DISTINCT observation_id) AS unique_observations
FROM {{fact_build}}
WHERE product_name IS NOT NULL
GROUP BY ALL
