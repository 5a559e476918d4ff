SELECT CAST(row_number() OVER (ORDER BY win_rate DESC NULLS LAST, total_disputes DESC,
                                    specialty ASC NULLS LAST) AS INTEGER) AS rank,
       specialty, win_rate, total_disputes
FROM (SELECT * FROM specialties
      ORDER BY total_disputes DESC, specialty ASC NULLS LAST LIMIT 15)
