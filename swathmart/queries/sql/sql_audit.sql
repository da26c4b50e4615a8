-- The verdict on every logged row.
SELECT request_id, clean_sql, verdict, detail FROM {{judged_requests}}
