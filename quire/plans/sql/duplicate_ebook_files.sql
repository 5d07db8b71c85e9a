WITH workbooks AS (
  SELECT source_file, max(loaded_at) AS loaded_at, count(*) AS lines, regexp_extract(source_file, '^(.*)/', 1) AS folder,
         list(CAST(row(sheet, row_no, banner, title, asin, isbn, units_sold, units_refunded, net_units_sold, pages_read, currency, royalty) AS VARCHAR)
              ORDER BY sheet, row_no) AS content
  FROM ebook_report_lines GROUP BY source_file
),
ranked AS (
  SELECT *, first_value(source_file) OVER (PARTITION BY folder, content ORDER BY loaded_at, source_file) AS original_file FROM workbooks
)
SELECT source_file, original_file, lines, loaded_at FROM ranked WHERE source_file <> original_file
