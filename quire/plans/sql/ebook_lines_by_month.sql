SELECT month, count(*) AS lines FROM ebook_sales GROUP BY month
