SELECT format('{:,}', count(*)) AS total_disputes,
       CAST(round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1) AS VARCHAR) || '%' AS provider_win_rate,
       CAST(round(100.0::DOUBLE * count(*) FILTER (WHERE is_batched) / nullif(count(*), 0), 1) AS VARCHAR) || '%' AS batch_rate,
       '$' || format('{:,}', CAST(round_even(sum(idre_fee), 0) AS BIGINT)) AS total_idre_fees,
       count(DISTINCT quarter) AS quarters_covered,
       strftime(max(received_at), '%Y-%m-%d') AS last_sync
FROM current
