SELECT asin, period, count(*) AS lines, CAST(sum(reported_net_units) AS BIGINT) AS reported_net_units,
       CAST(sum(revenue_usd) AS DECIMAL(18,2)) AS revenue_usd, max(author_id) AS author_id
FROM enriched_ebook WHERE asin IS NOT NULL GROUP BY asin, period
