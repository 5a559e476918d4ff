SELECT specialty, count(*) AS total_disputes,
       round(100.0::DOUBLE * count(*) FILTER (WHERE provider_won) / nullif(count(provider_won), 0), 1) AS win_rate,
       round(100.0::DOUBLE * count(*) / nullif(sum(count(*)) OVER (), 0), 1) AS pct_of_total
FROM current GROUP BY specialty
