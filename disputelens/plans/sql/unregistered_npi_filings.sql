SELECT c.provider_npi,
       CASE WHEN r.npi IS NULL THEN 'unregistered' ELSE 'deactivated' END AS status,
       count(*) AS disputes, min(c.quarter) AS first_quarter, max(c.quarter) AS last_quarter
FROM current c LEFT JOIN provider_registry r ON c.provider_npi = r.npi
WHERE regexp_full_match(c.provider_npi, '[0-9]{10}')
  AND (r.npi IS NULL OR (r.deactivated_on IS NOT NULL AND c.initiated_on > r.deactivated_on))
GROUP BY 1, 2
