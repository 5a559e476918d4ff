SELECT state, provider_name, count(*) AS total_disputes FROM current WHERE state = 'TX' GROUP BY state, provider_name
