SELECT state, payer_name, count(*) AS total_disputes FROM current GROUP BY state, payer_name
