-- The chart cache without its build time.
SELECT period_type, label AS period_label, ssar_config_id AS rc_id, count(*) AS count
FROM {{fact_by_period}}
WHERE period_type IN ('monthly', 'weekly', 'yearly')
GROUP BY ALL
