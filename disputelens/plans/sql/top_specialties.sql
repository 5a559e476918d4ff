SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_disputes DESC, specialty ASC NULLS LAST) AS INTEGER) AS rank,
         specialty, total_disputes, win_rate FROM specialties) WHERE rank <= 10
