SELECT 'payer' AS level, payer_name, NULL::VARCHAR AS specialty, NULL::VARCHAR AS state, count(*) AS disputes,
       round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1) AS loss_rate
FROM current GROUP BY payer_name
UNION ALL
SELECT 'payer_specialty', payer_name, specialty, NULL, count(*),
       round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1)
FROM current GROUP BY payer_name, specialty
UNION ALL
SELECT 'payer_state', payer_name, NULL, state, count(*),
       round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1)
FROM current GROUP BY payer_name, state
UNION ALL
SELECT 'payer_specialty_state', payer_name, specialty, state, count(*),
       round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1)
FROM current GROUP BY payer_name, specialty, state
