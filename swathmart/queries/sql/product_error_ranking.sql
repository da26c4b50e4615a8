-- The five commonest error patterns per product and band.
WITH messages AS (
    SELECT *, unnest(['S', 'L']) AS band, unnest([error_msg, lerror_msg]) AS message
    FROM {{scene_products}}
),
patterns AS (
    SELECT
        product_name, band,
        trim(regexp_replace(
            regexp_replace(lower(message), '\d+', '#', 'g'), '[[:space:]]+', ' ', 'g'
        ), ' ')
            AS pattern,
        count(*) AS scenes,
        count(DISTINCT observation_id) AS observations,
        max(parsed_at) AS last_parsed_at
    FROM messages
    GROUP BY ALL
)
SELECT
    product_name, band,
    row_number() OVER (PARTITION BY product_name, band ORDER BY scenes DESC, pattern)::INTEGER
        AS error_rank,
    pattern, scenes, observations, last_parsed_at
FROM patterns
WHERE pattern <> ''
QUALIFY error_rank <= 5
