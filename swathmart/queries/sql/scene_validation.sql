-- The scenes with at least one problem.
WITH corners AS (
    SELECT
        *,
        [corner1_lat, corner2_lat, corner3_lat, corner4_lat] AS lats,
        [corner1_lon, corner2_lon, corner3_lon, corner4_lon] AS lons
    FROM scene
)
SELECT id, observation_id, concat_ws(
    ',',
    if(observation_id IN (SELECT replace(refobs_id, 'oid_', '') FROM cop_observation),
        NULL, 'unknown_observation'),
    if(track IS NULL, 'no_track', NULL),
    if(frame IS NULL, 'no_frame', NULL),
    if(list_count(lats || lons) < 8, 'missing_corner', NULL),
    if(list_max([abs(y) FOR y IN lats]) > 90 OR list_max([abs(x) FOR x IN lons]) > 180,
        'corner_range', NULL),
    if(scene_end_time < scene_start_time, 'time_order', NULL),
    if(id < max(id) OVER (PARTITION BY observation_id, track, frame), 'repeated_unit', NULL)
) AS problems
FROM corners
QUALIFY problems <> ''
