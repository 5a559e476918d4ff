SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_disputes DESC, payer_name ASC NULLS LAST) AS INTEGER) AS rank,
         payer_name, total_disputes FROM payers) WHERE rank <= 15
