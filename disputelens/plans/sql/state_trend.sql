SELECT state, quarter, count(*) AS total_disputes FROM current WHERE state = 'TX' GROUP BY state, quarter
