WITH npi AS (
  SELECT provider_npi FROM current
  WHERE regexp_full_match(provider_npi, '[0-9]{10}') AND provider_name IS NOT NULL
  GROUP BY provider_npi ORDER BY count(DISTINCT provider_name) DESC, provider_npi LIMIT 1)
SELECT * FROM providers
WHERE provider_name IN (SELECT provider_name FROM current WHERE provider_npi = (SELECT provider_npi FROM npi))
