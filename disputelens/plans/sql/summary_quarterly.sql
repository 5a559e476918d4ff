SELECT quarter, count(*) AS total_disputes,
       round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1) AS win_rate,
       round(100.0::DOUBLE * count(*) FILTER (WHERE is_batched) / nullif(count(*), 0), 1) AS batch_rate
FROM current GROUP BY quarter
