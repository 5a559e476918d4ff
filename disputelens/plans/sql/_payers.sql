SELECT payer_name, count(*) AS total_disputes,
       round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1) AS loss_rate
FROM current GROUP BY payer_name
