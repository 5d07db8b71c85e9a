SELECT year, CAST(round_even(CAST(revenue_usd AS DOUBLE), 0) AS DECIMAL(18,2)) AS revenue_usd
FROM (SELECT year, coalesce(sum(revenue_usd), 0) AS revenue_usd FROM enriched_print
      WHERE title IS NOT NULL AND year IS NOT NULL GROUP BY year)
ORDER BY year DESC LIMIT 1
