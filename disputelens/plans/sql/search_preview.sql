SELECT count(*) OVER () AS match_count, rank, short_name FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_disputes DESC, provider_name ASC) AS INTEGER) AS rank,
         substr(provider_name, 1, 35) || '...' AS short_name
  FROM providers WHERE contains(lower(provider_name), 'radiology'))
QUALIFY rank <= 5
