-- Scenes with a valid centre, and the whole degrees of latitude and longitude it lies in.
SELECT
    *,
    if(scene_center_lat = 90, 89, floor(scene_center_lat))::INTEGER AS lat,
    if(scene_center_lon = 180, -180, floor(scene_center_lon))::INTEGER AS lon
FROM scene
WHERE abs(scene_center_lat) <= 90 AND abs(scene_center_lon) <= 180
