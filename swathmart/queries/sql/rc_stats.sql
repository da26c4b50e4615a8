-- The volume chart for four requests, when the cache holds months and weeks.
SELECT requested, label, count(*) AS count, answered_from
FROM {{fact_by_period}}
JOIN (
    VALUES
        ('monthly', 'monthly', 'cache'), ('weekly', 'weekly', 'cache'),
        ('yearly', 'yearly', 'fact'), ('hourly', 'monthly', 'cache')
) requests (requested, period_type, answered_from) USING (period_type)
GROUP BY ALL
