SELECT provider_name, payer_name, count(*) AS disputes,
       round(100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY provider_name), 1) AS share_pct,
       round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1) AS win_rate
FROM current GROUP BY provider_name, payer_name
