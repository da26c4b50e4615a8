-- Scenes per product and pair of band statuses.
SELECT *, scenes / sum(scenes) OVER (PARTITION BY product_name) AS share
FROM (
    SELECT product_name, lower(gen_status) AS s_status, lower(lgen_status) AS l_status,
        count(*) AS scenes
    FROM {{scene_products}}
    WHERE coalesce(gen_status, lgen_status) IS NOT NULL
    GROUP BY ALL
)
