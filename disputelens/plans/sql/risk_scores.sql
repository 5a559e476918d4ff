SELECT provider_name, risk_score, indicators, risk_score >= 30 AS flagged FROM scores
