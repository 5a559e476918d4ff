SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_disputes DESC, provider_name ASC NULLS LAST) AS INTEGER) AS rank,
         provider_name, total_disputes FROM providers) WHERE rank <= 15
