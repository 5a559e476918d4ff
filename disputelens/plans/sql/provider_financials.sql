SELECT provider_name, @pricing_measures, CAST(sum(idre_fee) AS DECIMAL(28, 2)) AS total_fees FROM current GROUP BY provider_name
