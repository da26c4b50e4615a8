-- Wanted, unfinished products as of 2026-07-01.
SELECT
    product_name,
    CASE
        WHEN workorder_id IS NULL THEN 'not_ordered'
        WHEN lower(gen_status) = 'failed' THEN 'failed'
        ELSE 'waiting'
    END AS state,
    CASE
        WHEN parsed_at >= '2026-06-24' THEN 'week'
        WHEN parsed_at >= '2026-06-01' THEN 'month'
        ELSE 'older'
    END AS age_band,
    count(*) AS open_products,
    count(DISTINCT observation_id) AS observations,
    min(parsed_at) AS oldest_parsed_at
FROM {{scene_products}}
WHERE flag = '1' AND lower(gen_status) IS DISTINCT FROM 'completed'
GROUP BY ALL
