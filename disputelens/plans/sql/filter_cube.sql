SELECT quarter, specialty, state, payer_name, count(*) AS disputes, count(provider_won) AS decided,
  count(*) FILTER (provider_won) AS provider_wins, count(*) FILTER (is_batched) AS batched,
  coalesce(sum(idre_fee), 0) AS total_fees,
  coalesce(sum(qpa) FILTER (qpa > 0 AND provider_offer IS NOT NULL), 0) AS priced_qpa,
  coalesce(sum(provider_offer) FILTER (qpa > 0 AND provider_offer IS NOT NULL), 0) AS priced_offers
FROM current GROUP BY ALL
