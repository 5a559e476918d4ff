WITH named AS (
  SELECT lower(trim(regexp_replace(provider_name, ' +', ' ', 'g'), ' ')) AS name, count(*) AS n, min(npi) AS npi
  FROM provider_registry GROUP BY 1)
SELECT c.dispute_id, coalesce(r.npi, CASE WHEN m.n = 1 THEN m.npi END) AS registered_npi,
  CASE WHEN r.npi IS NOT NULL THEN 'number' WHEN m.n = 1 THEN 'name' WHEN m.n > 1 THEN 'ambiguous' ELSE 'none' END AS matched_by
FROM current c LEFT JOIN provider_registry r ON r.npi = c.provider_npi
LEFT JOIN named m ON m.name = lower(trim(regexp_replace(c.provider_name, ' +', ' ', 'g'), ' '))
