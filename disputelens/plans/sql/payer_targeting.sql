SELECT provider_name, payer_name, disputes, CAST(provider_disputes AS BIGINT) AS provider_disputes, share_pct FROM targeting
