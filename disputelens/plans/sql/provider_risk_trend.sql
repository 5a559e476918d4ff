WITH pq AS (
  SELECT provider_name, quarter, count(*) AS n,
         count(*) FILTER (WHERE provider_won) AS won, count(provider_won) AS decided,
         count(*) FILTER (WHERE is_batched) AS batched
  FROM current GROUP BY provider_name, quarter),
quarters AS (SELECT DISTINCT provider_name, quarter FROM current),
firsts AS (SELECT provider_name, state, min(quarter) AS first_q FROM current
           WHERE state IS NOT NULL GROUP BY provider_name, state),
to_date AS (
  SELECT q.provider_name, q.quarter,
         (SELECT sum(n) FROM pq p WHERE p.provider_name IS NOT DISTINCT FROM q.provider_name AND p.quarter <= q.quarter) AS total_disputes,
         (SELECT sum(won) FROM pq p WHERE p.provider_name IS NOT DISTINCT FROM q.provider_name AND p.quarter <= q.quarter) AS won,
         (SELECT sum(decided) FROM pq p WHERE p.provider_name IS NOT DISTINCT FROM q.provider_name AND p.quarter <= q.quarter) AS decided,
         (SELECT sum(batched) FROM pq p WHERE p.provider_name IS NOT DISTINCT FROM q.provider_name AND p.quarter <= q.quarter) AS batched,
         (SELECT count(*) FROM firsts f WHERE f.provider_name IS NOT DISTINCT FROM q.provider_name AND f.first_q <= q.quarter) AS states_count
  FROM quarters q),
rated AS (
  SELECT provider_name, quarter, CAST(total_disputes AS BIGINT) AS total_disputes,
         round(100.0::DOUBLE * won / nullif(decided, 0), 1) AS win_rate,
         round(100.0::DOUBLE * batched / nullif(total_disputes, 0), 1) AS batch_rate,
         states_count
  FROM to_date)
SELECT provider_name, quarter, total_disputes, win_rate, batch_rate, states_count,
  CAST((CASE WHEN total_disputes > 10000 THEN 30 WHEN total_disputes > 1000 THEN 15 ELSE 0 END)
     + (CASE WHEN batch_rate > 90 THEN 20 ELSE 0 END)
     + (CASE WHEN states_count > 10 THEN 15 ELSE 0 END)
     + (CASE WHEN win_rate > 95 THEN 10 ELSE 0 END) AS INTEGER) AS risk_score,
  concat_ws(' | ',
     CASE WHEN total_disputes > 10000 THEN 'EXTREME VOLUME' WHEN total_disputes > 1000 THEN 'HIGH VOLUME' END,
     CASE WHEN batch_rate > 90 THEN 'BATCH EXPLOITATION' END,
     CASE WHEN states_count > 10 THEN 'MULTI-JURISDICTION' END,
     CASE WHEN win_rate > 95 THEN 'ANOMALOUS WIN RATE' END) AS indicators,
  ((CASE WHEN total_disputes > 10000 THEN 30 WHEN total_disputes > 1000 THEN 15 ELSE 0 END)
     + (CASE WHEN batch_rate > 90 THEN 20 ELSE 0 END)
     + (CASE WHEN states_count > 10 THEN 15 ELSE 0 END)
     + (CASE WHEN win_rate > 95 THEN 10 ELSE 0 END)) >= 30 AS flagged
FROM rated
