WITH sums AS (
  SELECT product_id, CAST(year AS INTEGER) AS year, CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(18,2)) AS revenue_usd
  FROM enriched_print WHERE product_id IS NOT NULL AND year IS NOT NULL GROUP BY product_id, year
),
names AS (
  SELECT * FROM catalog_i WHERE product_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1
)
SELECT product_id, year, catalog_title AS title, public_domain_work, royaltied, revenue_usd,
       CAST(sum(revenue_usd) OVER (PARTITION BY product_id) AS DECIMAL(18,2)) AS total_revenue
FROM sums JOIN names USING (product_id)
