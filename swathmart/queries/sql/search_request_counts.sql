-- Matching rows and pages per logged search.
SELECT
    request_id, valid,
    if(valid, coalesce(found, 0), NULL) AS total_rows,
    if(valid, greatest(ceil(found / 50), 1), NULL)::BIGINT AS total_pages
FROM {{logged_searches}}
LEFT JOIN (SELECT request_id, count(*) AS found FROM {{search_matches}} GROUP BY ALL)
    USING (request_id)
