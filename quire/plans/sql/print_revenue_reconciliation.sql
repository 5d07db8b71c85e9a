WITH outcomes AS (
  SELECT *, CASE WHEN catalog_row_no IS NULL THEN 'uncatalogued' WHEN title IS NULL THEN 'title' WHEN months_in_print IS NULL THEN 'months_in_print'
                 WHEN author IS NULL THEN 'author' WHEN product_line IS NULL THEN 'product_line' WHEN royaltied IS NULL THEN 'royaltied'
                 WHEN public_domain_work IS NULL THEN 'public_domain_work' WHEN author_id IS NULL THEN 'author_id'
                 WHEN page_count IS NULL THEN 'page_count' WHEN list_price IS NULL THEN 'list_price' ELSE 'reported' END AS outcome,
         coalesce(catalog_row_no > (SELECT min(c.row_no) FROM catalog_i c WHERE c.isbn_13 = e.isbn_13), false) AS repeated
  FROM enriched_print e WHERE source_file IS NOT NULL
)
SELECT CAST(year AS INTEGER) AS year, outcome, count(*) AS lines, CAST(coalesce(sum(net_units), 0) AS BIGINT) AS net_units,
       CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(18,2)) AS revenue_usd, count(*) FILTER (WHERE repeated) AS repeated_lines,
       CAST(coalesce(sum(revenue_usd) FILTER (WHERE repeated), 0) AS DECIMAL(18,2)) AS repeated_revenue
FROM outcomes GROUP BY year, outcome
