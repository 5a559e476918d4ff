-- Current disputes: per dispute_id the greatest row by quarter, received_at,
-- then the remaining columns in table order, null lowest.  Times are plain UTC.
SELECT * EXCLUDE (_rn) FROM (
  SELECT * REPLACE (timezone('UTC', received_at) AS received_at), row_number() OVER (
    PARTITION BY dispute_id
    ORDER BY quarter DESC, received_at DESC, dispute_id DESC, source_file DESC NULLS LAST,
             initiated_on DESC NULLS LAST, provider_name DESC NULLS LAST,
             provider_npi DESC NULLS LAST, state DESC NULLS LAST, specialty DESC NULLS LAST,
             payer_name DESC NULLS LAST, provider_won DESC NULLS LAST,
             is_batched DESC NULLS LAST, qpa DESC NULLS LAST, provider_offer DESC NULLS LAST,
             payer_offer DESC NULLS LAST, idre_fee DESC NULLS LAST) AS _rn
  FROM dispute_filings) WHERE _rn = 1
