SELECT * FROM providers WHERE regexp_matches(provider_name, '(?i)imaging')
