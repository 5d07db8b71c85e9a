WITH arrivals AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM print_report_lines GROUP BY source_file
  UNION ALL SELECT source_file, max(loaded_at) FROM ebook_report_lines GROUP BY source_file
),
arrived AS (
  SELECT 'print' AS channel, CAST(year AS INTEGER) AS year, loaded_at, revenue_usd FROM print_usd JOIN arrivals USING (source_file)
  UNION ALL SELECT 'ebook', CAST(extract(year FROM period) AS INTEGER), loaded_at, revenue_usd FROM ebook_sales JOIN arrivals USING (source_file)
  UNION ALL SELECT 'direct', CAST(extract(year FROM sale_date) AS INTEGER), entered_at, revenue_usd FROM direct_i
),
added AS (
  SELECT channel, year, CAST(date_trunc('month', loaded_at) AS DATE) AS arrival_month, count(*) AS lines_added,
         CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(18,2)) AS revenue_added
  FROM arrived GROUP BY ALL
)
SELECT *, CAST(sum(revenue_added) OVER (PARTITION BY channel, year ORDER BY arrival_month) AS DECIMAL(18,2)) AS revenue_known FROM added
