-- One row per scene and product, with all of the product's fields as text.
WITH cells AS (
    FROM (SELECT id, observation_id, parsed_at, COLUMNS('^produce')::VARCHAR FROM scene)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^produce')))
)
SELECT
    id, observation_id, parsed_at,
    upper(name[8:11]) AS product_name,
    max(value) FILTER (name[13:] = 'flag') AS flag,
    max(value) FILTER (name[13:] = 'workorder_id') AS workorder_id,
    max(value) FILTER (name[13:] = 'gen_status') AS gen_status,
    max(value) FILTER (name[13:] = 'error_msg') AS error_msg,
    max(value) FILTER (name[13:] = 'lgen_status') AS lgen_status,
    max(value) FILTER (name[13:] = 'lerror_msg') AS lerror_msg
FROM cells
GROUP BY ALL
