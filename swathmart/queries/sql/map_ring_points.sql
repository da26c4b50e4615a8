-- The vertices of each observation's first polygon, shifted across the date line.
WITH rings AS (
    SELECT
        observation_id,
        string_split(first(wkt_polygon ORDER BY track, frame NULLS FIRST, wkt_polygon)[10:-3], ',')
            AS pairs
    FROM {{fact_build}}
    WHERE wkt_polygon IS NOT NULL
    GROUP BY observation_id
),
vertices AS (
    SELECT
        observation_id,
        generate_subscripts(pairs, 1)::INTEGER AS vertex_no,
        split_part(unnest(pairs), ' ', 1)::DECIMAL(10, 6) AS x,
        split_part(unnest(pairs), ' ', 2)::DECIMAL(10, 6) AS y
    FROM rings
),
shifted AS (
    SELECT
        *,
        x - lag(x) OVER (PARTITION BY observation_id ORDER BY vertex_no) AS step,
        CASE WHEN step > 180 THEN -360 WHEN step < -180 THEN 360 ELSE 0 END AS shift
    FROM vertices
)
SELECT
    observation_id, vertex_no,
    x::DOUBLE AS lon,
    y::DOUBLE AS lat,
    (x + shift)::DOUBLE AS map_lon,
    (x + sum(shift) OVER (PARTITION BY observation_id ORDER BY vertex_no))::DOUBLE AS unwrapped_lon
FROM shifted
