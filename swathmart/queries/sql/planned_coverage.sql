-- Every scene centre of an observation tested against every edge of its drawable outlines.
WITH rings AS (
    SELECT
        id,
        replace(refobs_id, 'oid_', '') AS observation_id,
        regexp_extract_all(geometry_wkt, '([-\d.]+) +([-\d.]+)', 1)::DECIMAL(18, 6)[] AS lons,
        regexp_extract_all(geometry_wkt, '([-\d.]+) +([-\d.]+)', 2)::DECIMAL(18, 6)[] AS lats
    FROM cop_imaging_details
    JOIN {{planned_footprint_check}} USING (id)
    WHERE ring_state = 'ok'
),
pairs AS (
    SELECT rings.*, s.id AS scene_id, scene_center_lon AS x, scene_center_lat AS y
    FROM rings
    LEFT JOIN {{located_scenes}} s USING (observation_id)
),
edges AS (
    SELECT
        *,
        (lons[i + 1] - lons[i] + 540) % 360 - 180 AS width,
        (x - lons[i] + 540) % 360 - 180 AS east,
        east >= least(0, width) AND east < greatest(0, width)
            AND (lats[i + 1] - lats[i]) * (east / width) > y - lats[i] AS crosses
    FROM (SELECT *, unnest(range(1, len(lons))) AS i FROM pairs)
)
SELECT id, observation_id, count(scene_id) AS scenes, count(*) FILTER (inside) AS scenes_inside
FROM (
    SELECT id, observation_id, scene_id, count(*) FILTER (crosses) % 2 = 1 AS inside
    FROM edges
    GROUP BY ALL
    HAVING max(abs(lons[i])) <= 180 AND max(abs(lats[i])) <= 90
)
GROUP BY ALL
