SELECT provider_name, quarter, new_states FROM (
  SELECT provider_name, quarter, count(*) AS new_states,
         min(quarter) OVER (PARTITION BY provider_name) AS first_q
  FROM (SELECT provider_name, state, min(quarter) AS quarter FROM current
        WHERE state IS NOT NULL GROUP BY provider_name, state)
  GROUP BY provider_name, quarter)
WHERE quarter > first_q AND new_states > 5
