SELECT provider_name AS provider, total_disputes AS disputes, win_rate AS win_pct,
       batch_rate AS batch_pct, states_count AS states, top_specialty AS specialty
FROM providers
