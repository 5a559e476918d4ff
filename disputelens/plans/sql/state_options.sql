SELECT CAST(row_number() OVER (ORDER BY total_disputes DESC, state ASC NULLS LAST) AS INTEGER) AS rank, state
FROM states
