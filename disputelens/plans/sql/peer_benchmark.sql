WITH pooled AS (
  SELECT p.top_specialty, max(p.peers) AS peer_providers,
         round(100.0::DOUBLE * count(*) FILTER (WHERE c.provider_won) / nullif(count(c.provider_won), 0), 1) AS peer_win_rate,
         round(100.0::DOUBLE * count(*) FILTER (WHERE c.is_batched) / nullif(count(*), 0), 1) AS peer_batch_rate,
         round(100.0::DOUBLE * sum(c.provider_offer) FILTER (WHERE c.qpa > 0 AND c.provider_offer IS NOT NULL)
               / nullif(sum(c.qpa) FILTER (WHERE c.qpa > 0 AND c.provider_offer IS NOT NULL), 0), 1) AS peer_offer_pct
  FROM current c JOIN (SELECT *, count(*) OVER (PARTITION BY top_specialty) AS peers FROM providers) p ON c.provider_name IS NOT DISTINCT FROM p.provider_name
  WHERE p.top_specialty IS NOT NULL GROUP BY p.top_specialty),
ranked AS (
  SELECT provider_name, top_specialty,
         CASE WHEN top_specialty IS NULL THEN NULL ELSE
           coalesce((rank() OVER (PARTITION BY top_specialty ORDER BY total_disputes) - 1)::DOUBLE
             / nullif(count(*) OVER (PARTITION BY top_specialty) - 1, 0), 0) END AS volume_percentile
  FROM providers)
SELECT r.provider_name, r.top_specialty, q.peer_providers, q.peer_win_rate, q.peer_batch_rate, q.peer_offer_pct,
       round(b.win_rate - q.peer_win_rate, 1) AS win_diff, round(b.batch_rate - q.peer_batch_rate, 1) AS batch_diff,
       round(b.offer_pct - q.peer_offer_pct, 1) AS offer_diff, r.volume_percentile
FROM ranked r JOIN bench b ON r.provider_name IS NOT DISTINCT FROM b.provider_name
LEFT JOIN pooled q ON r.top_specialty = q.top_specialty
