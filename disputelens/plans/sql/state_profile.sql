SELECT state, format('{:,}', total_disputes) AS disputes,
       CAST(win_rate AS VARCHAR) || '%' AS win_rate,
       CAST(pct_of_total AS VARCHAR) || '%' AS national_share
FROM states WHERE state = 'TX'
