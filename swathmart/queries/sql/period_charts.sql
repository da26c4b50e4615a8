-- The chart counts for every period type and label.
WITH counted AS (SELECT *, [period_type, label] AS bucket FROM {{fact_by_period}})
SELECT
    bucket[1] AS period_type,
    bucket[2] AS label,
    l0_success_count, l0_failed_count, dpgs_success_count, dpgs_failed_count,
    rc_count, observation_count
FROM {{counts_by_bucket}}
