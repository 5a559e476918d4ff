SELECT state, provider_name, count(*) AS total_disputes FROM current GROUP BY state, provider_name
