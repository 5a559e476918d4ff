SELECT CAST(row_number() OVER (ORDER BY loss_rate DESC NULLS LAST, total_disputes DESC,
                                    payer_name ASC NULLS LAST) AS INTEGER) AS rank,
       payer_name, loss_rate, total_disputes
FROM (SELECT * FROM payers
      ORDER BY total_disputes DESC, payer_name ASC NULLS LAST LIMIT 15)
