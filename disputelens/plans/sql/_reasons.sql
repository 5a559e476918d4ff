SELECT f.* REPLACE (timezone('UTC', f.received_at) AS received_at), list_filter([
    CASE WHEN NOT regexp_full_match(f.source_file, 'idr_[0-9]{4}_q[1-4](_supplement)?\.csv') THEN 'bad_file' END,
    CASE WHEN f.provider_npi IS NOT NULL AND NOT regexp_full_match(f.provider_npi, '[0-9]{10}') THEN 'bad_npi' END,
    CASE WHEN f.state IS NOT NULL AND f.state NOT IN (SELECT code FROM state_codes) THEN 'bad_state' END,
    CASE WHEN f.qpa < 0 OR f.provider_offer < 0 OR f.payer_offer < 0 OR f.idre_fee < 0 THEN 'negative_amount' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM dispute_filings f
