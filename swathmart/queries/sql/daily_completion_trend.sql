-- Each day's units beside those of the trailing 12 days and of all days so far.
WITH days AS (
    SELECT label::DATE AS day, observation_count AS units, dpgs_success_count AS succeeded
    FROM {{period_charts}}
    WHERE period_type = 'daily'
)
SELECT
    today.day AS start_day, today.units, today.succeeded,
    sum(earlier.units) FILTER (today.day - earlier.day < 12)::BIGINT AS units_12d,
    sum(earlier.succeeded) FILTER (today.day - earlier.day < 12)::BIGINT AS succeeded_12d,
    succeeded_12d / units_12d AS success_rate_12d,
    sum(earlier.units - earlier.succeeded)::BIGINT AS open_total
FROM days today
JOIN days earlier ON earlier.day <= today.day
GROUP BY today.day, today.units, today.succeeded
