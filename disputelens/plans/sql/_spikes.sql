SELECT c.provider_name, c.quarter, c.n AS disputes, p.n AS prev_disputes,
       round(100.0::DOUBLE * (c.n - p.n) / p.n, 1) AS growth_pct
FROM (SELECT provider_name, quarter, count(*) AS n,
             CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 7, 1) AS INTEGER) - 1 AS qi
      FROM current GROUP BY provider_name, quarter) c
JOIN (SELECT provider_name, count(*) AS n,
             CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 7, 1) AS INTEGER) - 1 AS qi
      FROM current GROUP BY provider_name, quarter) p
  ON c.provider_name IS NOT DISTINCT FROM p.provider_name AND c.qi = p.qi + 1
WHERE c.n > 3 * p.n
