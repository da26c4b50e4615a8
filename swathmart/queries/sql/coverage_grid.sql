-- Scenes per one-degree cell.
SELECT
    lat AS cell_lat,
    lon AS cell_lon,
    count(*) AS scenes,
    count(DISTINCT observation_id) AS observations,
    count(DISTINCT cycle_number) AS cycles,
    count(*) FILTER (
        lower(producerslc_gen_status) = 'completed'
        AND lower(producegslc_gen_status) = 'completed'
        AND lower(producegcov_gen_status) = 'completed'
    ) AS ready_scenes,
    max(scene_start_time) AS last_imaged
FROM {{located_scenes}}
GROUP BY ALL
