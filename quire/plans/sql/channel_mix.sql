WITH cy AS (
  SELECT 'print' AS channel, year, CAST(sum(revenue_usd) AS DECIMAL(18,2)) AS revenue_usd
  FROM print_market_year GROUP BY year
  UNION ALL
  SELECT 'ebook', CAST(year(period) AS INTEGER), CAST(sum(revenue_usd) AS DECIMAL(18,2)) FROM ebook_sales GROUP BY 2
  UNION ALL
  SELECT 'direct', CAST(year(sale_date) AS INTEGER), CAST(sum(revenue_usd) AS DECIMAL(18,2)) FROM direct_i GROUP BY 2)
SELECT channel, year, revenue_usd,
       CAST(revenue_usd AS DOUBLE) / nullif(sum(CAST(revenue_usd AS DOUBLE)) OVER (PARTITION BY year), 0) AS share,
       lag(revenue_usd) OVER (PARTITION BY channel ORDER BY year) AS prior_revenue_usd,
       (CAST(revenue_usd AS DOUBLE) - lag(CAST(revenue_usd AS DOUBLE)) OVER (PARTITION BY channel ORDER BY year))
         / nullif(abs(lag(CAST(revenue_usd AS DOUBLE)) OVER (PARTITION BY channel ORDER BY year)), 0) AS change
FROM cy
