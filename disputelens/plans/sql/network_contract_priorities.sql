SELECT *, row_number() OVER (PARTITION BY payer_name ORDER BY extra_cost DESC, lost_disputes DESC, provider_name) AS priority
FROM (SELECT payer_name, provider_name, count(*) AS disputes, count(*) FILTER (provider_won) AS lost_disputes,
        coalesce(sum(provider_offer - payer_offer) FILTER (provider_won), 0) AS extra_cost
      FROM current WHERE payer_name IS NOT NULL AND provider_name IS NOT NULL GROUP BY ALL)
