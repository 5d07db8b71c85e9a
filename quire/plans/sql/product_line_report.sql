SELECT product_line, CAST(sum(net_units) AS BIGINT) AS net_units,
       CAST(sum(revenue_usd) AS DECIMAL(18,2)) AS revenue_usd, coalesce(sum(monthly_avg), 0) AS monthly_avg
FROM title_years GROUP BY product_line
