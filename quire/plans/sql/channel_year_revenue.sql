SELECT 'print' AS channel, year, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(revenue_usd) AS DECIMAL(18,2)) AS revenue_usd FROM print_market_year GROUP BY year
UNION ALL
SELECT 'ebook', CAST(year(period) AS INTEGER), count(*), CAST(sum(revenue_usd) AS DECIMAL(18,2)) FROM ebook_sales GROUP BY 2
UNION ALL
SELECT 'direct', CAST(year(sale_date) AS INTEGER), count(*), CAST(sum(revenue_usd) AS DECIMAL(18,2)) FROM direct_i GROUP BY 2
