-- The fact of the previous catalogue dump.
WITH cop_observation AS (FROM cop_observation_prev)
FROM {{fact_build}}
