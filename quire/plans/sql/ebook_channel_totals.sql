SELECT count(*) AS lines, CAST(sum(revenue_usd) AS DECIMAL(18,2)) AS revenue_usd,
       CAST(sum(reported_net_units) AS BIGINT) AS reported_net_units,
       CAST(sum(computed_net_units) AS BIGINT) AS computed_net_units FROM ebook_sales
