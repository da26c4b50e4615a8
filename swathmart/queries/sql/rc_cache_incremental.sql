-- Each cache cell under the previous and the current dump, both counted in full.
WITH old AS (WITH cop_observation AS (FROM cop_observation_prev) FROM {{cache_cells}})
SELECT
    period_type, period_label, rc_id,
    coalesce(max(count) FILTER (side = 'old'), 0) AS old_count,
    coalesce(max(count) FILTER (side = 'new'), 0) AS new_count
FROM (SELECT *, 'old' AS side FROM old UNION ALL SELECT *, 'new' FROM {{cache_cells}})
GROUP BY ALL
