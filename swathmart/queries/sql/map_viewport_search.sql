-- Scenes whose box touches latitudes -65 to 65 and longitudes 165 to 195.
SELECT
    id, observation_id, track, frame,
    list_min(lats) AS south,
    list_max(lats) AS north,
    list_min(lons)::DECIMAL(10, 6) AS west,
    list_max(lons)::DECIMAL(10, 6) AS east
FROM {{scene_outlines}}
WHERE south <= 65 AND north >= -65 AND (
    west <= 195 AND east >= 165
    OR west + 360 <= 195 AND east + 360 >= 165
    OR west - 360 <= 195 AND east - 360 >= 165
)
