-- Versions are runs of rows with equal bodies; a run's first row stands for it.
WITH bodied AS (
  SELECT * REPLACE (timezone('UTC', received_at) AS received_at),
    [initiated_on::VARCHAR, provider_name, provider_npi, state, specialty, payer_name, provider_won::VARCHAR,
     is_batched::VARCHAR, qpa::VARCHAR, provider_offer::VARCHAR, payer_offer::VARCHAR, idre_fee::VARCHAR] AS body
  FROM dispute_filings),
numbered AS (
  SELECT *, row_number() OVER w AS nth, lag(body) OVER w AS earlier
  FROM bodied WINDOW w AS (PARTITION BY dispute_id ORDER BY quarter, received_at, source_file, initiated_on NULLS FIRST,
    provider_name NULLS FIRST, provider_npi NULLS FIRST, state NULLS FIRST, specialty NULLS FIRST, payer_name NULLS FIRST,
    provider_won NULLS FIRST, is_batched NULLS FIRST, qpa NULLS FIRST, provider_offer NULLS FIRST,
    payer_offer NULLS FIRST, idre_fee NULLS FIRST)),
starts AS (
  SELECT *, row_number() OVER (PARTITION BY dispute_id ORDER BY nth) AS version,
    count(*) OVER (PARTITION BY dispute_id) AS versions
  FROM numbered WHERE earlier IS DISTINCT FROM body)
SELECT * EXCLUDE (body, nth, earlier, version, versions), version,
  CASE WHEN version = 1 THEN [] ELSE list_filter(
    ['initiated_on', 'provider_name', 'provider_npi', 'state', 'specialty', 'payer_name', 'provider_won', 'is_batched',
     'qpa', 'provider_offer', 'payer_offer', 'idre_fee'], lambda c, i: body[i] IS DISTINCT FROM earlier[i]) END AS changed_columns,
  version = versions AS is_current
FROM starts
