WITH author_years AS (
  SELECT author_id, CAST(year AS INTEGER) AS year, CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(18,2)) AS total_revenue
  FROM channel_lines WHERE year IS NOT NULL AND author_id IN (SELECT author_id FROM authors)
  GROUP BY author_id, year
),
lifetimes AS (
  SELECT *, CAST(sum(total_revenue) OVER (PARTITION BY author_id ORDER BY year) AS DECIMAL(18,2)) AS lifetime_revenue FROM author_years
),
-- in cents, where a double holds every half exactly
owed AS (
  SELECT *, CAST(round_even(CAST(least(lifetime_revenue, 10000) * 100 AS BIGINT) * 30 / 100.0
                            + CAST(greatest(lifetime_revenue - 10000, 0) * 100 AS BIGINT) * 35 / 100.0, 0) AS BIGINT) AS cents
  FROM lifetimes
)
SELECT author_id, year, total_revenue, lifetime_revenue,
       CAST((cents - coalesce(lag(cents) OVER (PARTITION BY author_id ORDER BY year), 0)) / 100.0 AS DECIMAL(18,2)) AS royalty_due,
       CAST(round_even(CAST(total_revenue AS DOUBLE) * 0.30::DOUBLE * 100, 0) / 100 AS DECIMAL(18,2)) AS flat_royalty
FROM owed
