SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, channel, count(*) AS sales,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(revenue_usd) AS DECIMAL(18,2)) AS revenue_usd
FROM direct_i GROUP BY 1, 2
