SELECT * FROM (
  SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, payer_name ASC NULLS LAST) AS INTEGER) AS rank,
         payer_name, count(*) AS total_disputes
  FROM current GROUP BY state, payer_name) WHERE rank <= 15
