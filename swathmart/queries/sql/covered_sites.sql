-- The rows of `pairs`, which the including statement defines, whose outline contains their site.
WITH edges AS (
    SELECT
        pairs AS pair, y,
        lon - 360 * sign(lon - lons[1]) * (abs(lon - lons[1]) > 180)::INTEGER AS x,
        lons[i]::DOUBLE AS x1, lats[i]::DOUBLE AS y1,
        lons[i % 4 + 1]::DOUBLE AS x2, lats[i % 4 + 1]::DOUBLE AS y2
    FROM pairs, range(1, 5) corners (i)
)
SELECT unnest(pair)
FROM edges
GROUP BY pair
HAVING count(*) FILTER (
        (y1 > y) <> (y2 > y) AND x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)
    ) % 2 = 1
    OR bool_or(
        (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
        AND (x - x1) * (x - x2) <= 0 AND (y - y1) * (y - y2) <= 0
    )
