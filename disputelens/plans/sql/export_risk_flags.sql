SELECT provider_name AS entity, total_disputes AS disputes,
       CAST(win_rate AS VARCHAR) || '%' AS win_rate_text, risk_score AS threat_level, indicators
FROM scores WHERE risk_score >= 30
