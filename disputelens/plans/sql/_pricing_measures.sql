avg(qpa)::DOUBLE AS mean_qpa, avg(provider_offer)::DOUBLE AS mean_provider_offer,
avg(payer_offer)::DOUBLE AS mean_payer_offer,
round(100.0::DOUBLE * sum(provider_offer) FILTER (WHERE qpa > 0 AND provider_offer IS NOT NULL)
      / nullif(sum(qpa) FILTER (WHERE qpa > 0 AND provider_offer IS NOT NULL), 0), 1) AS provider_offer_pct_of_qpa,
round(100.0::DOUBLE * sum(payer_offer) FILTER (WHERE qpa > 0 AND payer_offer IS NOT NULL)
      / nullif(sum(qpa) FILTER (WHERE qpa > 0 AND payer_offer IS NOT NULL), 0), 1) AS payer_offer_pct_of_qpa
