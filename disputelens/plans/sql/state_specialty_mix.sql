SELECT state, rank, specialty, total_disputes,
       round(100.0::DOUBLE * total_disputes / sum(total_disputes) OVER (PARTITION BY state), 1) AS share
FROM (SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, specialty ASC NULLS LAST) AS INTEGER) AS rank,
             specialty, count(*) AS total_disputes
      FROM current GROUP BY state, specialty) WHERE rank <= 10
