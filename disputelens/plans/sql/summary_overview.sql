SELECT count(*) AS total_disputes,
       round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1) AS provider_win_rate,
       round(100.0::DOUBLE * count(*) FILTER (WHERE is_batched) / nullif(count(*), 0), 1) AS batch_rate,
       CAST(sum(idre_fee) AS DECIMAL(28, 2)) AS total_idre_fees,
       count(DISTINCT quarter) AS quarters_covered,
       max(received_at) AS last_updated
FROM current
