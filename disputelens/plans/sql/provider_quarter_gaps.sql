SELECT p.provider_name, q.quarter
FROM (SELECT DISTINCT provider_name FROM current WHERE provider_name IS NOT NULL) p,
     (SELECT DISTINCT quarter FROM current) q
WHERE NOT EXISTS (SELECT 1 FROM current c WHERE c.provider_name = p.provider_name AND c.quarter = q.quarter)
