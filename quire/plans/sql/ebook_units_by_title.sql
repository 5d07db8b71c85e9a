SELECT title, CAST(coalesce(sum(computed_net_units), 0) AS BIGINT) AS net_units
FROM ebook_sales WHERE title IS NOT NULL GROUP BY title
