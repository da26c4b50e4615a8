-- Every site tested against every outline in its band of latitude.
WITH sites AS (
    SELECT cr_name, arg_max(longitude, id)::DOUBLE AS lon, arg_max(latitude, id)::DOUBLE AS y
    FROM corner_reflector
    GROUP BY cr_name
),
pairs AS (
    SELECT sites.*, id, lons, lats, cycle_number, producerslc_gen_status, scene_start_time
    FROM sites
    JOIN {{scene_outlines}} ON y BETWEEN list_min(lats) AND list_max(lats)
)
SELECT
    cr_name,
    count(id) AS scenes,
    count(DISTINCT cycle_number) AS cycles,
    count(*) FILTER (lower(producerslc_gen_status) = 'completed') AS ready_scenes,
    max(scene_start_time) AS last_imaged
FROM sites
LEFT JOIN {{covered_sites}} USING (cr_name)
GROUP BY cr_name
