SELECT provider_name, payer_name, disputes, provider_disputes,
       round(100.0::DOUBLE * disputes / provider_disputes, 1) AS share_pct
FROM (SELECT provider_name, payer_name, count(*) AS disputes,
             sum(count(*)) OVER (PARTITION BY provider_name) AS provider_disputes
      FROM current GROUP BY provider_name, payer_name)
WHERE payer_name IS NOT NULL AND disputes * 100 > provider_disputes * 50
