-- The newest 100 RIFG rows with completed level-0 processing.
SELECT observation_id, product_name, l0_status, cmd_ssar_start_datetime
FROM {{fact_build}}
WHERE product_name = 'RIFG' AND lower(l0_status) = 'completed'
ORDER BY cmd_ssar_start_datetime DESC, observation_id, l0_status
LIMIT 100
