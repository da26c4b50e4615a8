-- The latest plan of each id beside its catalogue entry.
WITH latest AS (
    SELECT
        refobs_id,
        try_cast(regexp_extract(
            cmd_ssar_start_datetime, '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$'
        ) AS TIMESTAMP) AS planned_start,
        ssar_config_id AS planned_config
    FROM observation_plan
    WHERE refobs_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY refobs_id
        ORDER BY introduced_in DESC, cmd_ssar_start_datetime DESC, ssar_config_id DESC
    )
)
SELECT
    coalesce(p.refobs_id, o.refobs_id) AS refobs_id,
    CASE
        WHEN o.refobs_id IS NULL THEN 'plan_only'
        WHEN p.refobs_id IS NULL THEN 'catalogue_only'
        WHEN planned_start IS NOT DISTINCT FROM cmd_ssar_start_datetime
            AND planned_config IS NOT DISTINCT FROM ssar_config_id THEN 'same'
        ELSE 'differs'
    END AS state,
    planned_start,
    cmd_ssar_start_datetime AS catalogue_start,
    planned_config,
    ssar_config_id AS catalogue_config
FROM latest p
FULL JOIN cop_observation o ON o.refobs_id = p.refobs_id
