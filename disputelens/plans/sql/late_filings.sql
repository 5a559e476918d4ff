SELECT f.quarter, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(f.received_at) - epoch_us(q.first_received) > 2592000000000) AS late_rows,
       count(DISTINCT CASE WHEN epoch_us(f.received_at) - epoch_us(q.first_received) > 2592000000000
                           THEN f.dispute_id END) AS late_disputes,
       CAST(max(floor((epoch_us(f.received_at) - epoch_us(q.first_received)) / 86400000000)) AS BIGINT) AS max_delay_days
FROM dispute_filings f
JOIN (SELECT quarter, min(received_at) AS first_received FROM dispute_filings GROUP BY quarter) q
  ON f.quarter = q.quarter
GROUP BY f.quarter
