-- A regression over all 102 weeks of each configuration, the empty ones included.
WITH history AS (
    SELECT ssar_config_id AS rc_id, (cmd_ssar_start_datetime::DATE - DATE '2024-07-01') // 7 AS week
    FROM cop_observation
    WHERE cmd_ssar_start_datetime >= '2024-07-01' AND week <= 101
),
weekly AS (
    SELECT rc_id, n AS week, count(*) FILTER (history.week = n) AS rows
    FROM history, range(102) weeks (n)
    GROUP BY rc_id, n
),
lines AS (
    SELECT
        rc_id,
        regr_intercept(rows, week) AS intercept,
        regr_slope(rows, week) AS slope,
        sum(rows)::BIGINT AS history_rows
    FROM weekly
    GROUP BY rc_id
)
SELECT
    rc_id,
    DATE '2024-07-01' + 7 * n::INTEGER AS week_start,
    greatest(intercept + slope * n, 0) AS forecast,
    history_rows
FROM lines, range(102, 106) weeks (n)
