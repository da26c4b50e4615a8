-- The logged searches with their filter values read, null where unset, and whether they are valid.
WITH typed AS (
    SELECT request_id, page_no, nullif(COLUMNS(* EXCLUDE (request_id, page_no)), '') AS "\0"
    FROM search_request
)
SELECT
    request_id,
    greatest(page_no, 1) AS page,
    try_cast(if(length(cmd_start) = 16, cmd_start || ':00', cmd_start) AS TIMESTAMP) AS since,
    replace(cmd_end, 'T', ' ') AS until,
    replace(trim(ob_id), '*', '%') AS id_pattern,
    replace(trim(wo_id), '*', '%') AS order_pattern,
    session_id,
    trim(rc_id) AS config,
    lower(trim(l0_status)) AS status,
    try_cast(trim(cycle_no) AS INTEGER) AS cycle,
    (cmd_start IS NULL OR since IS NOT NULL
        AND regexp_full_match(cmd_start, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d)?)?'))
    AND (cycle_no IS NULL OR cycle IS NOT NULL AND regexp_full_match(trim(cycle_no), '[+-]?\d+'))
    AND coalesce(regexp_full_match(id_pattern, '(?s)([^\\]|\\.)*'), true)
    AND coalesce(regexp_full_match(order_pattern, '(?s)([^\\]|\\.)*'), true) AS valid
FROM typed
