-- Provider summary over current disputes.
SELECT g.provider_name, g.total_disputes, g.win_rate, g.batch_rate,
       coalesce(s.states_count, 0) AS states_count, t.top_specialty,
       round(100.0::DOUBLE * g.total_disputes / nullif(sum(g.total_disputes) OVER (), 0), 1) AS pct_of_total
FROM (SELECT provider_name, count(*) AS total_disputes,
             round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1) AS win_rate,
             round(100.0::DOUBLE * count(*) FILTER (WHERE is_batched) / nullif(count(*), 0), 1) AS batch_rate
      FROM current GROUP BY provider_name) g
LEFT JOIN (SELECT provider_name, count(DISTINCT state) AS states_count FROM current
           WHERE state IS NOT NULL GROUP BY provider_name) s
  ON g.provider_name IS NOT DISTINCT FROM s.provider_name
LEFT JOIN (SELECT provider_name, specialty AS top_specialty FROM (
             SELECT provider_name, specialty, row_number() OVER (
               PARTITION BY provider_name ORDER BY count(*) DESC, specialty ASC) AS r
             FROM current WHERE specialty IS NOT NULL GROUP BY provider_name, specialty)
           WHERE r = 1) t
  ON g.provider_name IS NOT DISTINCT FROM t.provider_name
