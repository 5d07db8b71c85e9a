SELECT i.isbn_13,
  CAST(coalesce(p.r, 0) AS DECIMAL(18,2)) AS print_revenue,
  CAST(coalesce(a.r, 0) + coalesce(b.r, 0) AS DECIMAL(18,2)) AS ebook_revenue,
  CAST(coalesce(d.r, 0) AS DECIMAL(18,2)) AS direct_revenue,
  CAST(coalesce(p.r, 0) + coalesce(a.r, 0) + coalesce(b.r, 0) + coalesce(d.r, 0) AS DECIMAL(18,2)) AS total_revenue
FROM (SELECT DISTINCT isbn_13 FROM catalog WHERE isbn_13 IS NOT NULL) i
LEFT JOIN (SELECT isbn_13, sum(revenue_usd) AS r FROM print_usd GROUP BY 1) p USING (isbn_13)
LEFT JOIN (SELECT m.isbn_13, sum(e.revenue_usd) AS r FROM ebook_sales e JOIN asin_map m ON e.asin = m.asin GROUP BY 1) a USING (isbn_13)
LEFT JOIN (SELECT replace(isbn, '-', '') AS t, sum(revenue_usd) AS r FROM ebook_sales
           WHERE sheet = 'paperbacks' AND isbn IS NOT NULL GROUP BY 1) b ON b.t = CAST(i.isbn_13 AS VARCHAR)
LEFT JOIN (SELECT isbn_13, sum(revenue_usd) AS r FROM direct_i WHERE isbn_13 IS NOT NULL GROUP BY 1) d USING (isbn_13)
