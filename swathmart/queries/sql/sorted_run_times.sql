-- The exact run times that the quantile estimates are drawn from.
SELECT prod_name, nodename, list_sort(list((epoch_us(ended) - epoch_us(started)) / 1e6)) AS seconds
FROM (SELECT DISTINCT * FROM {{parsed_runs}})
WHERE status = 0 AND ended > started
GROUP BY ALL
