WITH ty AS (
  SELECT title, year, coalesce(sum(revenue_usd), 0) AS revenue_usd
  FROM enriched_print WHERE title IS NOT NULL AND year IS NOT NULL GROUP BY title, year)
SELECT title, false AS is_total,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2016) AS DECIMAL(18,2)) AS y2016,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2017) AS DECIMAL(18,2)) AS y2017,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2018) AS DECIMAL(18,2)) AS y2018,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2019) AS DECIMAL(18,2)) AS y2019,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2020) AS DECIMAL(18,2)) AS y2020,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2021) AS DECIMAL(18,2)) AS y2021,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2022) AS DECIMAL(18,2)) AS y2022,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2023) AS DECIMAL(18,2)) AS y2023,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2024) AS DECIMAL(18,2)) AS y2024,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2025) AS DECIMAL(18,2)) AS y2025
FROM ty GROUP BY title
UNION ALL
SELECT NULL, true,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2016) AS DECIMAL(18,2)) AS y2016,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2017) AS DECIMAL(18,2)) AS y2017,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2018) AS DECIMAL(18,2)) AS y2018,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2019) AS DECIMAL(18,2)) AS y2019,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2020) AS DECIMAL(18,2)) AS y2020,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2021) AS DECIMAL(18,2)) AS y2021,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2022) AS DECIMAL(18,2)) AS y2022,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2023) AS DECIMAL(18,2)) AS y2023,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2024) AS DECIMAL(18,2)) AS y2024,
       CAST(sum(revenue_usd) FILTER (WHERE year = 2025) AS DECIMAL(18,2)) AS y2025
FROM ty
