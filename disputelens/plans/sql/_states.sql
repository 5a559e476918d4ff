-- State summary over current disputes.
SELECT g.state, g.total_disputes, g.win_rate,
       round(100.0::DOUBLE * g.total_disputes / nullif(sum(g.total_disputes) OVER (), 0), 1) AS pct_of_total,
       t.top_provider
FROM (SELECT state, count(*) AS total_disputes,
             round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1) AS win_rate
      FROM current GROUP BY state) g
LEFT JOIN (SELECT state, provider_name AS top_provider FROM (
             SELECT state, provider_name, row_number() OVER (
               PARTITION BY state ORDER BY count(*) DESC, provider_name ASC) AS r
             FROM current WHERE provider_name IS NOT NULL GROUP BY state, provider_name)
           WHERE r = 1) t
  ON g.state IS NOT DISTINCT FROM t.state
