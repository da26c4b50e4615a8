-- The ids whose rows differ between the previous and the current dump.
WITH pairs AS (
    SELECT refobs_id, old, new, to_json(old) AS old_json, to_json(new) AS new_json
    FROM (SELECT refobs_id, t AS old FROM cop_observation_prev t)
    FULL JOIN (SELECT refobs_id, t AS new FROM cop_observation t) USING (refobs_id)
)
SELECT
    refobs_id,
    CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change,
    if(change = 'update', array_to_string(list_sort([
        name FOR name IN json_keys(new_json)
        IF json_extract_string(old_json, name) IS DISTINCT FROM json_extract_string(new_json, name)
    ]), ','), NULL) AS changed_columns,
    old.lob_status AS old_status,
    new.lob_status AS new_status,
    old.modified_date AS old_modified,
    new.modified_date AS new_modified
FROM pairs
WHERE old IS DISTINCT FROM new
