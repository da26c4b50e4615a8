-- The fact: eight product rows per tracked scene, one audit row for any other joined row.
WITH joined AS (
    SELECT
        replace(o.refobs_id, 'oid_', '') AS clean_id,
        o.cmd_ssar_start_datetime, o.cmd_ssar_end_datetime, o.ssar_config_id, o.datatake_id,
        o.lob_status, o.dumping_orbit, s.*
    FROM cop_observation o
    LEFT JOIN scene s ON s.observation_id = replace(o.refobs_id, 'oid_', '')
    WHERE o.cmd_ssar_start_datetime >= TIMESTAMP '1999-12-31 23:55:00'
),
unpivoted AS (
    SELECT *, unnest(CASE WHEN track IS NULL THEN [NULL] ELSE [
        ['RIFG', producerifg_workorder_id, producerifg_gen_status],
        ['RUNW', producerunw_workorder_id, producerunw_gen_status],
        ['GCOV', producegcov_workorder_id, producegcov_gen_status],
        ['GSLC', producegslc_workorder_id, producegslc_gen_status],
        ['RSLC', producerslc_workorder_id, producerslc_gen_status],
        ['GOFF', producegoff_workorder_id, producegoff_gen_status],
        ['GUNW', producegunw_workorder_id, producegunw_gen_status],
        ['ROFF', produceroff_workorder_id, produceroff_gen_status]
    ] END) AS product
    FROM joined
)
SELECT
    clean_id AS observation_id,
    concat(clean_id, '_', frame, '_', track) AS obs_key,
    NULL::VARCHAR AS sess_id,
    cmd_ssar_start_datetime,
    cmd_ssar_end_datetime::VARCHAR AS cmd_ssar_end_datetime,
    ssar_config_id,
    datatake_id,
    lob_status AS l0_status,
    dumping_orbit AS dump_orbit,
    track,
    if(track IS NULL, NULL, frame) AS frame,
    if(track IS NULL, NULL, master_wid) AS masterwork_order_id,
    if(track IS NULL, NULL, cycle_number) AS cycle_no,
    if(track IS NULL, NULL, scene_no) AS scene_no,
    if(track IS NULL, NULL, crid_id) AS crid_id,
    if(track IS NULL, NULL, format(
        'POLYGON(({0},{1},{2},{3},{0}))',
        corner1_lon || ' ' || corner1_lat, corner3_lon || ' ' || corner3_lat,
        corner4_lon || ' ' || corner4_lat, corner2_lon || ' ' || corner2_lat
    )) AS wkt_polygon,
    product[1] AS product_name,
    product[2] AS product_workorder_id,
    product[3] AS product_status
FROM unpivoted
