SELECT title, CAST(row_number() OVER (PARTITION BY title ORDER BY year) - 1 AS INTEGER) AS position,
       year, CAST(revenue_usd AS DECIMAL(18,2)) AS revenue_usd
FROM (SELECT title, year, coalesce(sum(revenue_usd), 0) AS revenue_usd
      FROM enriched_print WHERE title IS NOT NULL AND year BETWEEN 2016 AND 2025 GROUP BY title, year)
