SELECT provider_name, state, count(*) AS disputes,
       round(100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY provider_name), 1) AS share_pct,
       min(quarter) AS first_quarter, max(quarter) AS last_quarter
FROM current GROUP BY provider_name, state
