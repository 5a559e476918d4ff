SELECT count(*) AS top_n,
       CAST(round_even(coalesce(sum(coalesce(CAST(pct_of_total AS DECIMAL(30, 10)), 0)), 0), 1) AS DOUBLE) AS pct_top
FROM (SELECT * FROM providers ORDER BY total_disputes DESC, provider_name ASC NULLS LAST LIMIT 20)
