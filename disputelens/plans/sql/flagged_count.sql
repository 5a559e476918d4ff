SELECT count(*) AS flagged FROM scores WHERE risk_score >= 30
