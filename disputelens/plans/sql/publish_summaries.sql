SELECT 'summary_overview' AS table_name, 1::BIGINT AS row_count
UNION ALL SELECT 'summary_providers', count(*) FROM providers
UNION ALL SELECT 'summary_states', count(*) FROM states
UNION ALL SELECT 'summary_specialties', count(*) FROM specialties
UNION ALL SELECT 'summary_payers', count(*) FROM payers
UNION ALL SELECT 'summary_quarterly', count(DISTINCT quarter) FROM current
UNION ALL SELECT 'state_providers', count(*) FROM (SELECT DISTINCT state, provider_name FROM current)
UNION ALL SELECT 'state_specialties', count(*) FROM (SELECT DISTINCT state, specialty FROM current)
UNION ALL SELECT 'state_payers', count(*) FROM (SELECT DISTINCT state, payer_name FROM current)
UNION ALL SELECT 'state_quarterly', count(*) FROM (SELECT DISTINCT state, quarter FROM current)
