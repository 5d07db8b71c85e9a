SELECT author_id, CAST(year AS INTEGER) AS year,
       count(*) FILTER (WHERE channel = 'print') AS print_lines,
       count(*) FILTER (WHERE channel = 'ebook') AS ebook_lines,
       CAST(coalesce(sum(revenue_usd) FILTER (WHERE channel = 'print'), 0) AS DECIMAL(18,2)) AS print_revenue,
       CAST(coalesce(sum(revenue_usd) FILTER (WHERE channel = 'ebook'), 0) AS DECIMAL(18,2)) AS ebook_revenue,
       CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(round_even(CAST(coalesce(sum(revenue_usd), 0) AS DOUBLE) * 0.30::DOUBLE * 100, 0) / 100 AS DECIMAL(18,2)) AS royalty_due,
       count(*) FILTER (WHERE channel = 'print') > 0 AND count(*) FILTER (WHERE channel = 'ebook') > 0 AS eligible
FROM channel_lines WHERE year IS NOT NULL AND author_id IN (SELECT author_id FROM authors)
GROUP BY author_id, year
