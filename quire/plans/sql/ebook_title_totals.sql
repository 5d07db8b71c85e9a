SELECT title, count(*) AS lines, CAST(sum(computed_net_units) AS BIGINT) AS computed_net_units,
       CAST(sum(reported_net_units) AS BIGINT) AS reported_net_units,
       CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(18,2)) AS revenue_usd
FROM ebook_sales WHERE title IS NOT NULL GROUP BY title
