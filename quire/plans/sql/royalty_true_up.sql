WITH arrivals AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM print_report_lines GROUP BY source_file
  UNION ALL SELECT source_file, max(loaded_at) FROM ebook_report_lines GROUP BY source_file
),
workbooks AS (
  SELECT source_file, max(loaded_at) AS loaded_at,
         list(CAST(row(sheet, row_no, banner, title, asin, isbn, units_sold, units_refunded, net_units_sold, pages_read, currency, royalty) AS VARCHAR)
              ORDER BY sheet, row_no) AS content
  FROM ebook_report_lines GROUP BY source_file
),
copies AS (
  SELECT source_file FROM (SELECT source_file, row_number() OVER (PARTITION BY regexp_extract(source_file, '^(.*)/', 1), content ORDER BY loaded_at, source_file) AS n FROM workbooks) WHERE n > 1
),
author_lines AS (
  SELECT author_id, year, source_file, revenue_usd FROM enriched_print WHERE source_file IS NOT NULL
  UNION ALL SELECT author_id, year, source_file, revenue_usd FROM enriched_ebook
),
states AS (
  SELECT author_id, CAST(year AS INTEGER) AS year,
         CAST(coalesce(sum(revenue_usd) FILTER (WHERE CAST(loaded_at AS DATE) <= make_date(CAST(year AS BIGINT) + 1, 3, 31)), 0) AS DECIMAL(18,2)) AS stated_revenue,
         CAST(coalesce(sum(revenue_usd) FILTER (WHERE source_file NOT IN (SELECT source_file FROM copies)), 0) AS DECIMAL(18,2)) AS restated_revenue
  FROM author_lines JOIN arrivals USING (source_file)
  WHERE author_id IN (SELECT author_id FROM authors) AND make_date(CAST(year AS BIGINT) + 1, 3, 31) <= DATE '2025-04-15'
  GROUP BY author_id, year
),
due AS (
  SELECT *, CAST(round_even(CAST(stated_revenue AS DOUBLE) * 0.30::DOUBLE * 100, 0) / 100 AS DECIMAL(18,2)) AS stated_royalty,
         CAST(round_even(CAST(restated_revenue AS DOUBLE) * 0.30::DOUBLE * 100, 0) / 100 AS DECIMAL(18,2)) AS restated_royalty
  FROM states
)
SELECT *, CAST(restated_royalty - stated_royalty AS DECIMAL(18,2)) AS adjustment FROM due
