-- Every fact row once per period type, with its label.
SELECT *, unnest([
    {period_type: 'till_now', label: 'All Time'},
    {period_type: 'daily', label: strftime(cmd_ssar_start_datetime, '%Y-%m-%d')},
    {period_type: 'weekly', label: strftime(cmd_ssar_start_datetime, '%G-%V')},
    {period_type: 'monthly', label: strftime(cmd_ssar_start_datetime, '%Y-%m')},
    {period_type: 'yearly', label: strftime(cmd_ssar_start_datetime, '%Y')}
], recursive := true)
FROM {{fact_with_core_statuses}}
