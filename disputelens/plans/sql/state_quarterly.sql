SELECT state, quarter, count(*) AS total_disputes FROM current GROUP BY state, quarter
