SELECT * FROM (
  SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, provider_name ASC NULLS LAST) AS INTEGER) AS rank,
         provider_name, count(*) AS total_disputes
  FROM current GROUP BY state, provider_name) WHERE rank <= 20
