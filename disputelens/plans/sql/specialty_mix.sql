SELECT rank, specialty, total_disputes,
       round(100.0::DOUBLE * total_disputes / sum(total_disputes) OVER (), 1) AS share
FROM (SELECT CAST(row_number() OVER (ORDER BY total_disputes DESC, specialty ASC NULLS LAST) AS INTEGER) AS rank,
             specialty, total_disputes FROM specialties) WHERE rank <= 10
