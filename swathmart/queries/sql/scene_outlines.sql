-- Scenes with valid corners: their outline, with longitudes moved toward corner 1's.
WITH outlines AS (
    SELECT
        *,
        [corner1_lon, corner3_lon, corner4_lon, corner2_lon] AS stored_lons,
        [corner1_lat, corner3_lat, corner4_lat, corner2_lat] AS lats
    FROM scene
)
SELECT *, [
    CASE WHEN x - corner1_lon > 180 THEN x - 360 WHEN corner1_lon - x > 180 THEN x + 360 ELSE x END
    FOR x IN stored_lons
] AS lons
FROM outlines
WHERE len([x FOR x IN stored_lons IF abs(x) <= 180]) = 4
    AND len([y FOR y IN lats IF abs(y) <= 90]) = 4
