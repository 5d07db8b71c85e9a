SELECT product_line, year, count(*) AS lines, CAST(sum(net_units) AS BIGINT) AS net_units,
       CAST(sum(revenue_usd) AS DECIMAL(18,2)) AS revenue_usd
FROM enriched_print WHERE product_line IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
