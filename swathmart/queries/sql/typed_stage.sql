-- The planner's list with zero dates nulled and each column strictly converted.
WITH cleaned AS (
    SELECT if(starts_with(COLUMNS(*), '0000-00-00'), NULL, COLUMNS(*)) AS "\0" FROM observation_plan
),
well_formed AS (
    SELECT
        refobs_id, obs_type, lsar_joint_op_time_offset, ssar_joint_op_time_offset, priority,
        lsar_path, ssar_path, datatake_id, obs_support, introduced_in,
        try_cast(regexp_extract(
            COLUMNS('.*_datetime'), '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$'
        ) AS TIMESTAMP) AS "\0",
        regexp_extract(COLUMNS('along.*|.*squint.*|.*config_id|segment.*'), '^[+-]?\d+$') AS "\0"
    FROM cleaned
)
SELECT
    refobs_id, obs_type, ref_start_datetime, ref_end_datetime,
    try_cast(along_track_time_offset AS BIGINT) AS along_track_time_offset,
    try_cast(lsar_squint_time_offset AS INTEGER) AS lsar_squint_time_offset,
    try_cast(ssar_squint_time_offset AS INTEGER) AS ssar_squint_time_offset,
    lsar_joint_op_time_offset, ssar_joint_op_time_offset, priority,
    cmd_lsar_start_datetime, cmd_lsar_end_datetime, cmd_ssar_start_datetime, cmd_ssar_end_datetime,
    lsar_path, ssar_path,
    try_cast(lsar_config_id AS SMALLINT) AS lsar_config_id,
    try_cast(ssar_config_id AS SMALLINT) AS ssar_config_id,
    datatake_id,
    try_cast(segment_datatake_on_ssr AS SMALLINT) AS segment_datatake_on_ssr,
    obs_support, introduced_in
FROM well_formed
