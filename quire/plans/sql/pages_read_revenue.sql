WITH pages AS (
  SELECT e.asin, CAST(strptime(string_split_regex(trim(banner), '\s+')[1] || ' ' || string_split_regex(trim(banner), '\s+')[2], '%B %Y') AS DATE) AS period,
         e.pages_read, e.currency, e.royalty
  FROM ebook_report_lines e WHERE sheet = 1
),
rates AS (
  SELECT rate_month, upper(currency) AS currency, rate FROM (UNPIVOT fx_rates ON gbp, eur, jpy, aud, cad, brl, mxn, inr INTO NAME currency VALUE rate)
),
paid AS (
  SELECT p.*, CASE WHEN p.currency = 'USD' THEN CAST(round_even(royalty * 100, 0) / 100 AS DECIMAL(18,2))
                   WHEN r.rate IS NOT NULL THEN CAST(round_even(royalty * r.rate * 100, 0) / 100 AS DECIMAL(18,2)) ELSE 0 END AS revenue_usd
  FROM pages p LEFT JOIN rates r ON r.rate_month = p.period AND r.currency = p.currency
),
sums AS (
  SELECT asin, period, count(*) AS lines, CAST(coalesce(sum(pages_read), 0) AS BIGINT) AS pages_read, CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(18,2)) AS revenue_usd
  FROM paid GROUP BY asin, period
)
SELECT s.*, CAST(s.revenue_usd AS DOUBLE) * 1000 / nullif(s.pages_read, 0) AS usd_per_1000_pages, m.author_id FROM sums s LEFT JOIN asin_map m USING (asin)
