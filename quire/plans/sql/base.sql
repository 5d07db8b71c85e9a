-- Ingest and enrichment rules as common table expressions over the raw
-- sources, with the default parameters: as_of 2025-04-15, GBP spot 1.3328.
print_last AS (
  SELECT source_file, max(row_no) AS last_row FROM print_report_lines GROUP BY source_file
),
print_named AS (
  SELECT l.*, regexp_extract(l.source_file, '([^/]*?)(\.[^./]*)?$', 1) AS stem
  FROM print_report_lines l JOIN print_last p USING (source_file)
  WHERE l.row_no < p.last_row
),
print_sales AS (
  SELECT source_file, row_no,
         TRY_CAST(regexp_replace(stem, '(UK|GC)$', '') AS INTEGER) AS year,
         CASE WHEN stem LIKE '%UK' THEN 'UK' WHEN stem LIKE '%GC' THEN 'GC' ELSE 'US' END AS market,
         isbn_13, title, author, page_count, reporting_currency_code AS currency,
         ytd_net_quantity AS net_units, CAST(ytd_pub_comp AS DECIMAL(18,2)) AS amount
  FROM print_named
),
print_usd AS (
  SELECT source_file, row_no, year, market, CAST(coalesce(isbn_13, 0) AS BIGINT) AS isbn_13, title,
         author, page_count, currency, CAST(coalesce(net_units, 0) AS BIGINT) AS net_units, amount,
         CASE WHEN currency = 'GBP'
              THEN CAST(round_even(CAST(amount AS DOUBLE) * 1.3328::DOUBLE * 100, 0) / 100 AS DECIMAL(18,2))
              ELSE amount END AS revenue_usd
  FROM print_sales
),
catalog_i AS (
  SELECT row_no, pub_date, isbn_13, asin, product_id, title AS catalog_title, product_line,
         CASE royaltied WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS royaltied,
         CASE public_domain_work WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS public_domain_work,
         round_even(CAST(DATE '2025-04-15' - pub_date AS DOUBLE) / 30.436875::DOUBLE * 100, 0) / 100
           AS months_in_print,
         royaltied_author_id AS author_id, CAST(us_list_price AS DECIMAL(18,2)) AS list_price
  FROM catalog
),
enriched_print AS (
  SELECT s.source_file, s.row_no, c.row_no AS catalog_row_no, coalesce(s.isbn_13, c.isbn_13) AS isbn_13,
         s.year, s.market, s.title, s.author, s.page_count, s.currency, s.net_units, s.amount,
         s.revenue_usd, c.catalog_title, c.product_id, c.asin, c.product_line, c.royaltied,
         c.public_domain_work, c.months_in_print, c.author_id, c.list_price
  FROM print_usd s FULL OUTER JOIN catalog_i c ON s.isbn_13 = c.isbn_13
),
ebook_tok AS (
  SELECT *, string_split_regex(trim(banner), '\s+') AS tok
  FROM ebook_report_lines WHERE sheet IN (0, 2)
),
ebook_dated AS (
  SELECT *, CAST(strptime(tok[1] || ' ' || tok[2], '%B %Y') AS DATE) AS period FROM ebook_tok
),
ebook_sales AS (
  SELECT e.source_file, CASE e.sheet WHEN 0 THEN 'e-books' ELSE 'paperbacks' END AS sheet, e.row_no,
         e.period, e.tok[1] AS month, CAST(e.tok[2] AS INTEGER) AS year, e.title, e.asin, e.isbn,
         e.currency, e.royalty, e.units_sold, e.units_refunded,
         e.units_sold - e.units_refunded AS computed_net_units, e.net_units_sold AS reported_net_units,
         CASE WHEN e.currency IN ('USD','GBP','EUR','JPY','AUD','CAD','BRL','MXN','INR')
              THEN CAST(round_even(e.royalty * (CASE e.currency WHEN 'USD' THEN 1.0::DOUBLE
                     WHEN 'GBP' THEN f.gbp WHEN 'EUR' THEN f.eur WHEN 'JPY' THEN f.jpy
                     WHEN 'AUD' THEN f.aud WHEN 'CAD' THEN f.cad WHEN 'BRL' THEN f.brl
                     WHEN 'MXN' THEN f.mxn WHEN 'INR' THEN f.inr END) * 100, 0) / 100 AS DECIMAL(18,2))
              ELSE CAST(0 AS DECIMAL(18,2)) END AS revenue_usd,
         CASE WHEN e.currency IN ('USD','GBP','EUR','JPY','AUD','CAD','BRL','MXN','INR')
              THEN 'converted' ELSE 'unsupported' END AS fx_status
  FROM ebook_dated e LEFT JOIN fx_rates f ON f.rate_month = e.period
),
asin_map AS (
  SELECT asin, row_no AS catalog_row_no, author_id, isbn_13, product_id, catalog_title AS title
  FROM (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY row_no) AS rn
        FROM catalog_i WHERE asin IS NOT NULL)
  WHERE rn = 1
),
enriched_ebook AS (
  SELECT e.*, m.author_id FROM ebook_sales e LEFT JOIN asin_map m ON e.asin = m.asin
),
direct_i AS (
  SELECT sale_id, sale_date, isbn_13, title, channel, quantity,
         CAST(usdeq_pub_comp AS DECIMAL(18,2)) AS revenue_usd, entered_at
  FROM direct_sales
),
title_years AS (
  SELECT title, months_in_print, author, isbn_13, product_line, royaltied, public_domain_work, year,
         author_id, page_count, list_price,
         CAST(sum(net_units) AS BIGINT) AS net_units,
         CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(18,2)) AS revenue_usd,
         round_even(CAST(coalesce(sum(revenue_usd), 0) AS DOUBLE) / nullif(months_in_print, 0) * 100, 0)
           / 100 AS monthly_avg
  FROM enriched_print
  WHERE title IS NOT NULL AND months_in_print IS NOT NULL AND author IS NOT NULL
    AND isbn_13 IS NOT NULL AND product_line IS NOT NULL AND royaltied IS NOT NULL
    AND public_domain_work IS NOT NULL AND year IS NOT NULL AND author_id IS NOT NULL
    AND page_count IS NOT NULL AND list_price IS NOT NULL
  GROUP BY title, months_in_print, author, isbn_13, product_line, royaltied, public_domain_work, year,
           author_id, page_count, list_price
),
frontlist AS (
  SELECT * FROM title_years WHERE months_in_print < 12
),
frontlist_bounds AS (
  SELECT CAST(count(revenue_usd) AS BIGINT) AS row_count,
         quantile_cont(CAST(revenue_usd AS DOUBLE), 0.05) AS lower,
         quantile_cont(CAST(revenue_usd AS DOUBLE), 0.95) AS upper
  FROM frontlist
),
frontlist_trimmed AS (
  SELECT f.* FROM frontlist f, frontlist_bounds b
  WHERE CAST(f.revenue_usd AS DOUBLE) > b.lower AND CAST(f.revenue_usd AS DOUBLE) < b.upper
),
product_totals AS (
  SELECT product_id, CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(18,2)) AS total_revenue
  FROM enriched_print WHERE product_id IS NOT NULL AND year IS NOT NULL GROUP BY product_id
),
public_domain AS (
  SELECT c.product_id, c.row_no AS catalog_row_no, c.catalog_title AS title, c.product_line,
         t.total_revenue, c.months_in_print, c.public_domain_work,
         round_even(CAST(t.total_revenue AS DOUBLE) / nullif(c.months_in_print, 0) * 100, 0) / 100
           AS monthly_avg
  FROM catalog_i c JOIN product_totals t USING (product_id)
  WHERE coalesce(c.public_domain_work, false)
),
royaltied_products AS (
  SELECT c.product_id, c.row_no AS catalog_row_no, c.catalog_title AS title, c.product_line,
         t.total_revenue, c.months_in_print, c.royaltied,
         round_even(CAST(t.total_revenue AS DOUBLE) / nullif(c.months_in_print, 0) * 100, 0) / 100
           AS monthly_avg
  FROM catalog_i c JOIN product_totals t USING (product_id)
  WHERE coalesce(c.royaltied, false)
),
large_format AS (
  SELECT title, right(title, 25) AS label, CAST(sum(net_units) AS BIGINT) AS net_units,
         CAST(sum(revenue_usd) AS DECIMAL(18,2)) AS revenue_usd,
         coalesce(sum(monthly_avg), 0) AS monthly_avg
  FROM title_years WHERE page_count >= 800 OR list_price >= 99
  GROUP BY title
),
print_market_year AS (
  SELECT year, market, count(*) AS lines, CAST(sum(net_units) AS BIGINT) AS net_units,
         CAST(sum(revenue_usd) AS DECIMAL(18,2)) AS revenue_usd
  FROM print_usd GROUP BY year, market
),
channel_lines AS (
  SELECT author_id, 'print' AS channel, year, currency, title, product_id AS product,
         net_units AS units, revenue_usd
  FROM enriched_print WHERE author_id IS NOT NULL AND source_file IS NOT NULL
  UNION ALL
  SELECT author_id, 'ebook', year, currency, title, asin, reported_net_units, revenue_usd
  FROM enriched_ebook WHERE author_id IS NOT NULL
),
royalties_2024 AS (
  SELECT a.author_id,
         CAST(coalesce(t.print_lines, 0) AS BIGINT) AS print_lines,
         CAST(coalesce(t.ebook_lines, 0) AS BIGINT) AS ebook_lines,
         CAST(coalesce(t.print_revenue, 0) AS DECIMAL(18,2)) AS print_revenue,
         CAST(coalesce(t.ebook_revenue, 0) AS DECIMAL(18,2)) AS ebook_revenue,
         CAST(coalesce(t.print_revenue, 0) + coalesce(t.ebook_revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
         CAST(round_even(CAST(coalesce(t.print_revenue, 0) + coalesce(t.ebook_revenue, 0) AS DOUBLE)
              * 0.30::DOUBLE * 100, 0) / 100 AS DECIMAL(18,2)) AS royalty_due,
         coalesce(t.print_lines, 0) > 0 AND coalesce(t.ebook_lines, 0) > 0 AS eligible
  FROM authors a LEFT JOIN (
    SELECT author_id,
           count(*) FILTER (WHERE channel = 'print') AS print_lines,
           count(*) FILTER (WHERE channel = 'ebook') AS ebook_lines,
           sum(revenue_usd) FILTER (WHERE channel = 'print') AS print_revenue,
           sum(revenue_usd) FILTER (WHERE channel = 'ebook') AS ebook_revenue
    FROM channel_lines WHERE year = 2024 GROUP BY author_id
  ) t USING (author_id)
),
dashboard AS (
  SELECT 10000.0::DOUBLE AS goal, y.*, (SELECT count(DISTINCT asin) + count(DISTINCT isbn) FROM ebook_sales)
           AS distinct_products,
         (SELECT CAST(sum(reported_net_units) AS BIGINT) FROM ebook_sales) AS ebook_net_units,
         (SELECT count(*) FROM frontlist) AS frontlist_count,
         (SELECT round_even(coalesce(sum(monthly_avg), 0) * 100, 0) / 100 FROM frontlist)
           AS frontlist_contribution,
         (SELECT avg(monthly_avg) FROM frontlist_trimmed) AS trimmed_mean
  FROM (
    SELECT p.print_ytd, e.ebook_ytd, d.direct_ytd,
           CAST(p.print_ytd + e.ebook_ytd + d.direct_ytd AS DECIMAL(18,2)) AS ytd_total
    FROM (SELECT CAST(round_even(CAST(coalesce(sum(revenue_usd), 0) AS DOUBLE), 0) AS DECIMAL(18,2)) AS print_ytd
          FROM enriched_print WHERE year = 2025) p,
         (SELECT CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(18,2)) AS ebook_ytd
          FROM ebook_sales WHERE year = 2025) e,
         (SELECT CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(18,2)) AS direct_ytd
          FROM direct_i WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-04-15') d
  ) y
),
dashboard_row AS (
  SELECT goal, annualized / 12 AS run_rate, goal - annualized / 12 AS gap, print_ytd, ebook_ytd,
         direct_ytd, ytd_total, annualized, distinct_products, ebook_net_units, frontlist_count,
         frontlist_contribution, trimmed_mean,
         CAST(trunc((goal - annualized / 12) / nullif(trimmed_mean, 0)) AS BIGINT) AS titles_needed
  FROM (SELECT *, CAST(ytd_total AS DOUBLE) * (365.0::DOUBLE / 104) AS annualized FROM dashboard)
)
