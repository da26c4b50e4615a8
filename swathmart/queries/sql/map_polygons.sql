-- The first polygon of each observation with completed level-0 processing.
SELECT
    observation_id,
    first(wkt_polygon ORDER BY track, frame NULLS FIRST, wkt_polygon) AS wkt_polygon
FROM {{fact_build}}
WHERE wkt_polygon IS NOT NULL AND lower(l0_status) = 'completed'
GROUP BY observation_id
