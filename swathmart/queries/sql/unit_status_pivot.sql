-- The greatest status of each core product per unit.
SELECT
    observation_id, track, frame,
    max(rslc) AS rslc_status,
    max(gslc) AS gslc_status,
    max(gcov) AS gcov_status,
    coalesce(
        rslc_status = 'completed' AND gslc_status = 'completed' AND gcov_status = 'completed', false
    ) AS succeeded
FROM {{fact_with_core_statuses}}
GROUP BY observation_id, track, frame
