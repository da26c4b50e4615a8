-- The summary counts of `counted`, which has one bucket or no rows.
SELECT * EXCLUDE (bucket) FROM {{counts_by_bucket}}
UNION ALL
SELECT 0, 0, 0, 0, NULL, NULL, 0, 0 WHERE NOT EXISTS (FROM counted)
