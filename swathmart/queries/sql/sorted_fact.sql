-- The fact as search results show it, with each row's place in search order.
SELECT
    row_number() OVER (
        ORDER BY
            cmd_ssar_start_datetime DESC, observation_id, product_name, track, frame,
            product_workorder_id, ssar_config_id, sess_id, datatake_id, cmd_ssar_end_datetime,
            dump_orbit, l0_status, masterwork_order_id, cycle_no, scene_no, crid_id, wkt_polygon,
            product_status
    ) AS place,
    observation_id AS refobs_id,
    ssar_config_id, sess_id, datatake_id, cmd_ssar_start_datetime, cmd_ssar_end_datetime,
    dump_orbit,
    track, frame, l0_status, masterwork_order_id, cycle_no, scene_no, crid_id, wkt_polygon,
    product_workorder_id, product_name, product_status
FROM {{fact_build}}
