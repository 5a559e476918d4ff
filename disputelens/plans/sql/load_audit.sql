SELECT a.source_file, a.rows, a.distinct_disputes, a.rows - d.distinct_rows AS repeated_rows,
       a.invalid_rows, a.first_received, a.last_received
FROM (SELECT source_file, count(*) AS rows, count(DISTINCT dispute_id) AS distinct_disputes,
             count(*) FILTER (WHERE len(reasons) > 0) AS invalid_rows, min(received_at) AS first_received,
             max(received_at) AS last_received
      FROM checked GROUP BY source_file) a
JOIN (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM dispute_filings)
      GROUP BY source_file) d ON a.source_file = d.source_file
