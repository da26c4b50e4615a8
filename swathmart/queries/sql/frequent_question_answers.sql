-- Every question, with the reply that it got most often and the verdict on that.
WITH replies AS (
    SELECT trim(question) AS question, clean_sql, verdict, detail,
        count(DISTINCT request_id) AS times
    FROM {{judged_requests}}
    JOIN sql_request USING (request_id)
    WHERE trim(question) <> ''
    GROUP BY ALL
)
SELECT question, sum(times) OVER (PARTITION BY question)::BIGINT AS requests,
    clean_sql, verdict, detail
FROM replies
QUALIFY row_number() OVER (PARTITION BY question ORDER BY times DESC, clean_sql) = 1
