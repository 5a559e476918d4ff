WITH a AS (
  SELECT round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1) AS all_win_rate,
         round(100.0::DOUBLE * count(*) FILTER (WHERE is_batched) / nullif(count(*), 0), 1) AS all_batch_rate,
         round(100.0::DOUBLE * sum(provider_offer) FILTER (WHERE qpa > 0 AND provider_offer IS NOT NULL)
               / nullif(sum(qpa) FILTER (WHERE qpa > 0 AND provider_offer IS NOT NULL), 0), 1) AS all_offer_pct
  FROM current)
SELECT b.provider_name, b.win_rate, b.batch_rate, b.offer_pct, a.all_win_rate, a.all_batch_rate, a.all_offer_pct,
       round(b.win_rate - a.all_win_rate, 1) AS win_diff, round(b.batch_rate - a.all_batch_rate, 1) AS batch_diff,
       round(b.offer_pct - a.all_offer_pct, 1) AS offer_diff
FROM bench b, a
