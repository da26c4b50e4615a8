-- Every fiftieth row of the sorted fact.
SELECT
    place // 50 + 1 AS page_no,
    cmd_ssar_start_datetime,
    refobs_id AS observation_id,
    product_name, track, frame,
    least(50, count(*) OVER () - place + 1)::INTEGER AS rows_on_page
FROM {{sorted_fact}}
QUALIFY place % 50 = 1
