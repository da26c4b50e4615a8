-- The processing log with its valid start and end texts as timestamps.
WITH form AS (SELECT '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?' AS time_text)
SELECT
    product_run.*,
    if(regexp_full_match(start_time, time_text), try(start_time::TIMESTAMP), NULL) AS started,
    if(regexp_full_match(end_time, time_text), try(end_time::TIMESTAMP), NULL) AS ended
FROM product_run, form
