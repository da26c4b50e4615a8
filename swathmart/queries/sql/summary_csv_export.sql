-- The lines of the summary export.
WITH counted AS (SELECT *, 1 AS bucket FROM {{fact_with_core_statuses}})
SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS line_no, unnest([
    '"Metric","Value"',
    format('"L0 Completed Count","{}"', coalesce(l0_success_count, 0)),
    format('"L0 Failed Count","{}"', coalesce(l0_failed_count, 0)),
    format('"RC ID Count","{}"', rc_count),
    format('"Session Count","{}"', session_count),
    format('"Observation Count","{}"', observation_count),
    format('"DataTake Count","{}"', datatake_count)
]) AS line
FROM {{counts_in_one_row}}
