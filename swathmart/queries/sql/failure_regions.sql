-- Bad three-degree cells, each with all the bad cells it can reach over shared edges.
WITH RECURSIVE bad AS (
    SELECT
        (floor(lat / 3) * 3)::INTEGER AS cell_lat,
        (floor(lon / 3) * 3)::INTEGER AS cell_lon,
        count(*) AS scenes,
        count(*) FILTER (lower(producerslc_gen_status) = 'failed') AS failed_scenes
    FROM {{located_scenes}}
    GROUP BY ALL
    HAVING failed_scenes * 6 >= scenes
),
steps AS (
    SELECT a.cell_lat AS y, a.cell_lon AS x, b.cell_lat AS next_y, b.cell_lon AS next_x
    FROM bad a, bad b
    WHERE x = next_x AND abs(y - next_y) = 3 OR y = next_y AND abs(x - next_x) IN (3, 357)
),
reach AS (
    SELECT cell_lat, cell_lon, cell_lat AS y, cell_lon AS x FROM bad
    UNION
    SELECT cell_lat, cell_lon, next_y, next_x FROM reach JOIN steps USING (y, x)
)
SELECT
    cell_lat, cell_lon, scenes, failed_scenes,
    min([y, x])[1] AS region_lat,
    min([y, x])[2] AS region_lon,
    count(*) AS region_cells
FROM bad
JOIN reach USING (cell_lat, cell_lon)
GROUP BY ALL
