SELECT product_line, market, CAST(year AS INTEGER) AS year,
       grouping(product_line) = 1 AS all_product_lines, grouping(market) = 1 AS all_markets, grouping(year) = 1 AS all_years,
       count(*) AS lines, CAST(sum(net_units) AS BIGINT) AS net_units, CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(18,2)) AS revenue_usd
FROM enriched_print WHERE source_file IS NOT NULL
GROUP BY CUBE (product_line, market, year)
HAVING count(*) > 0
