WITH isbns AS (
  SELECT isbn_13, catalog_title AS title FROM catalog_i WHERE isbn_13 IS NOT NULL QUALIFY row_number() OVER (PARTITION BY isbn_13 ORDER BY row_no) = 1
),
recent AS (
  SELECT * FROM ebook_sales WHERE period BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'
),
sales AS (
  SELECT isbn_13, CASE year WHEN 2025 THEN 12 WHEN 2024 THEN 9 ELSE 0 END * revenue_usd AS print_twelfths, 0 AS ebook, 0 AS direct FROM print_usd
  UNION ALL SELECT m.isbn_13, 0, e.revenue_usd, 0 FROM recent e JOIN asin_map m USING (asin)
  UNION ALL SELECT i.isbn_13, 0, e.revenue_usd, 0 FROM recent e JOIN isbns i ON replace(e.isbn, '-', '') = CAST(i.isbn_13 AS VARCHAR) WHERE e.sheet = 'paperbacks'
  UNION ALL SELECT isbn_13, 0, 0, revenue_usd FROM direct_i WHERE sale_date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'
),
sums AS (
  -- twelfths of cents that are half way are exact in doubles
  SELECT i.isbn_13, i.title, CAST(round_even(CAST(coalesce(sum(print_twelfths), 0) * 100 AS DOUBLE) / 12, 0) / 100 AS DECIMAL(18,2)) AS print_revenue,
         CAST(coalesce(sum(ebook), 0) AS DECIMAL(18,2)) AS ebook_revenue, CAST(coalesce(sum(direct), 0) AS DECIMAL(18,2)) AS direct_revenue
  FROM isbns i LEFT JOIN sales USING (isbn_13) GROUP BY i.isbn_13, i.title
)
SELECT *, CAST(print_revenue + ebook_revenue + direct_revenue AS DECIMAL(18,2)) AS trailing_revenue,
       CAST(print_revenue + ebook_revenue + direct_revenue AS DOUBLE) / 12 AS run_rate
FROM sums
