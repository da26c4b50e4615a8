-- The 50 rows after a cursor inside the standing observation.
SELECT row_number() OVER (ORDER BY place) AS row_no, * EXCLUDE (place)
FROM {{sorted_fact}}
WHERE CASE
    WHEN cmd_ssar_start_datetime <> '2025-03-10 04:12:30'
        THEN cmd_ssar_start_datetime < '2025-03-10 04:12:30'
    WHEN refobs_id <> '202506900999999' THEN refobs_id > '202506900999999'
    WHEN product_name IS DISTINCT FROM 'ROFF' THEN coalesce(product_name > 'ROFF', true)
    WHEN track <> 90 THEN track > 90
    ELSE coalesce(frame > 1000, true)
END
QUALIFY row_no <= 50
