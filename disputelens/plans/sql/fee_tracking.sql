SELECT quarter, fee_disputes, total_fees, mean_fee,
       CAST(sum(coalesce(total_fees, 0)) OVER (ORDER BY quarter ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(28, 2)) AS running_total_fees
FROM (SELECT quarter, count(idre_fee) AS fee_disputes, CAST(sum(idre_fee) AS DECIMAL(28, 2)) AS total_fees,
             avg(idre_fee)::DOUBLE AS mean_fee FROM current GROUP BY quarter)
