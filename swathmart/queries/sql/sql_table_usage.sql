-- Distinct requests per month and table name.
SELECT
    strftime(asked_at, '%Y-%m') AS month,
    regexp_replace(name, '^public\.', '') AS table_name,
    count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (verdict = 'ok') AS accepted,
    max(asked_at) AS last_asked_at
FROM (SELECT *, unnest(if(len(names) = 0, [NULL], names)) AS name FROM {{judged_requests}})
GROUP BY ALL
