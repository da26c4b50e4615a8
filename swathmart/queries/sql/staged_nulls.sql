-- Rows and nulls per column of `staged`, which the including statement defines.
-- A zero date counts as null.
UNPIVOT (
    SELECT
        count(*) AS row_count,
        count(*) - count(nullif(starts_with(COLUMNS(*)::VARCHAR, '0000-00-00'), true)) AS "\0"
    FROM staged
)
ON COLUMNS(* EXCLUDE (row_count))
INTO NAME column_name VALUE null_count
