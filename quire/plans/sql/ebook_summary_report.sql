SELECT CAST(sum(revenue_usd) AS DECIMAL(18,2)) AS lifetime_revenue_usd, count(DISTINCT asin) AS distinct_asins,
       CAST(sum(reported_net_units) AS BIGINT) AS net_units
FROM ebook_sales WHERE sheet = 'e-books'
