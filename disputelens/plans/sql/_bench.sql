SELECT provider_name,
       round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1) AS win_rate,
       round(100.0::DOUBLE * count(*) FILTER (WHERE is_batched) / count(*), 1) AS batch_rate,
       round(100.0::DOUBLE * sum(provider_offer) FILTER (WHERE qpa > 0 AND provider_offer IS NOT NULL)
             / nullif(sum(qpa) FILTER (WHERE qpa > 0 AND provider_offer IS NOT NULL), 0), 1) AS offer_pct
FROM current GROUP BY provider_name
