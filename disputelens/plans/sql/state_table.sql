SELECT state, total_disputes AS disputes, win_rate AS win_pct, pct_of_total AS national_pct, top_provider
FROM states
