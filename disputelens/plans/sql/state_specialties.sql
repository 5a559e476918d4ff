SELECT state, specialty, count(*) AS total_disputes FROM current GROUP BY state, specialty
