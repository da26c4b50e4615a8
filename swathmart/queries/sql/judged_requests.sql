-- Each logged SQL text with the table names in it, its verdict and the verdict's detail.
WITH cleaned AS (
    SELECT *, regexp_replace(
        regexp_replace(coalesce(raw_sql, ''), '```sql|```', '', 'g'),
        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
    ) AS clean_sql
    FROM sql_request
),
scanned AS (
    SELECT
        *,
        regexp_extract_all(lower(clean_sql), '[\pL\pN_]+') AS words,
        [
            lower(name)
            FOR name IN regexp_extract_all(
                clean_sql, '(?i)(from|join)[\t-\r\x{85}\pZ]+([\pL\pN_.]+)', 2
            )
        ] AS names
    FROM cleaned
),
findings AS (
    SELECT
        *,
        [
            word FOR word IN [
                'insert', 'update', 'delete', 'drop', 'truncate', 'alter', 'create', 'grant',
                'revoke', 'replace', 'copy', 'vacuum', 'analyze', 'reindex'
            ] IF list_contains(words, word)
        ] AS blocked,
        [
            name FOR name IN list_sort(list_distinct(names))
            IF NOT regexp_full_match(name, '(public\.)?(analytic_table|rc_cache)')
        ] AS bad
    FROM scanned
)
SELECT
    request_id, asked_at, clean_sql, names,
    CASE
        WHEN clean_sql = '' THEN 'empty'
        WHEN clean_sql NOT ILIKE 'select%' THEN 'not_select'
        WHEN len(blocked) > 0 THEN 'blocked_word'
        WHEN len(bad) > 0 THEN 'bad_table'
        WHEN contains(lower(clean_sql), 'cannot_answer') THEN 'cannot_answer'
        ELSE 'ok'
    END AS verdict,
    CASE verdict
        WHEN 'blocked_word' THEN blocked[1]
        WHEN 'bad_table' THEN array_to_string(bad, ',')
    END AS detail
FROM findings
