-- The state of each planned outline and of its box.
WITH parsed AS (
    SELECT
        id, geometry_wkt, bounds_json,
        regexp_replace(regexp_replace(geometry_wkt, ' *([(),]) *', '\1', 'g'), ' +', ' ', 'g')
            AS tight,
        regexp_full_match(
            regexp_replace(tight, '-?\d+(\.\d+)?', '0', 'g'), 'POLYGON\(\(0 0(,0 0)*\)\)'
        ) AS well_formed,
        if(well_formed, string_split(tight[10:-3], ','), NULL) AS pairs,
        if(json_valid(bounds_json), bounds_json, NULL)::JSON AS box
    FROM cop_imaging_details
),
measured AS (
    SELECT
        *,
        [split_part(pair, ' ', 1)::DECIMAL(30, 12) FOR pair IN pairs] AS lons,
        [split_part(pair, ' ', 2)::DECIMAL(30, 12) FOR pair IN pairs] AS lats,
        json_type(box, ['$.south', '$.north', '$.west', '$.east']) AS side_types
    FROM parsed
)
SELECT
    id,
    CASE
        WHEN geometry_wkt IS NULL THEN 'missing'
        WHEN NOT well_formed THEN 'malformed'
        WHEN len(lons) < 4 OR lons[1] <> lons[-1] OR lats[1] <> lats[-1] THEN 'open'
        ELSE 'ok'
    END AS ring_state,
    len(lons)::INTEGER AS points,
    len([i FOR i IN range(1, len(lons)) IF abs(lons[i + 1] - lons[i]) > 180]) > 0 AS crosses_180,
    CASE
        WHEN bounds_json IS NULL THEN 'missing'
        WHEN len([t FOR t IN side_types IF t IN ('DOUBLE', 'BIGINT', 'UBIGINT')]) IS DISTINCT FROM 4
            THEN 'malformed'
        WHEN ring_state <> 'ok' THEN NULL
        WHEN list_min(lats) >= (box ->> 'south')::DECIMAL(30, 12)
            AND list_max(lats) <= (box ->> 'north')::DECIMAL(30, 12)
            AND list_min(lons) >= (box ->> 'west')::DECIMAL(30, 12)
            AND list_max(lons) <= (box ->> 'east')::DECIMAL(30, 12) THEN 'contains'
        ELSE 'misses'
    END AS box_state
FROM measured
