SELECT period, currency, count(*) AS lines, sum(royalty) AS royalty,
       CAST(sum(revenue_usd) AS DECIMAL(18,2)) AS revenue_usd, max(fx_status) AS fx_status
FROM ebook_sales GROUP BY period, currency
