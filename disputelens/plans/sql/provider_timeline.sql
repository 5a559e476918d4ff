SELECT c.provider_name, c.quarter, c.disputes, c.win_rate, c.batch_rate,
       round(100.0::DOUBLE * (c.disputes - p.n) / nullif(p.n, 0), 1) AS growth_pct
FROM (SELECT provider_name, quarter, count(*) AS disputes,
             round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1) AS win_rate,
             round(100.0::DOUBLE * count(*) FILTER (WHERE is_batched) / count(*), 1) AS batch_rate,
             CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 7, 1) AS INTEGER) - 1 AS qi
      FROM current GROUP BY provider_name, quarter) c
LEFT JOIN (SELECT provider_name, count(*) AS n,
                  CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 7, 1) AS INTEGER) - 1 AS qi
           FROM current GROUP BY provider_name, quarter) p
  ON c.provider_name IS NOT DISTINCT FROM p.provider_name AND c.qi = p.qi + 1
