-- Every file tested against every observation.
WITH pairs AS (
    SELECT
        f.id AS file_id,
        o.file_id = f.id AS own,
        coalesce(
            valid_from_ref_datetime <= ref_start_datetime
                AND ref_start_datetime < valid_until_ref_datetime,
            false
        ) AS covers,
        row_number() OVER (PARTITION BY o.id, covers ORDER BY processed_at DESC, f.id DESC) AS age
    FROM processed_files f
    LEFT JOIN cop_observation o ON true
)
SELECT
    file_id,
    count(*) FILTER (own) AS loaded,
    count(*) FILTER (own AND NOT covers) AS loaded_outside,
    count(*) FILTER (covers) AS covered,
    count(*) FILTER (covers AND age = 1) AS newest_for
FROM pairs
GROUP BY file_id
