SELECT provider_name,
       count(*) FILTER (WHERE qpa > 0 AND provider_offer IS NOT NULL) AS priced_disputes,
       round(100.0::DOUBLE * sum(provider_offer) FILTER (WHERE qpa > 0 AND provider_offer IS NOT NULL)
             / nullif(sum(qpa) FILTER (WHERE qpa > 0 AND provider_offer IS NOT NULL), 0), 1) AS offer_pct_of_qpa
FROM current GROUP BY provider_name
