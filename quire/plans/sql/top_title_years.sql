SELECT CAST(row_number() OVER (ORDER BY monthly_avg DESC NULLS LAST, isbn_13, year, title, author,
         months_in_print, product_line, royaltied, public_domain_work, author_id, page_count, list_price) AS INTEGER) AS rank,
       title, isbn_13, year, months_in_print, net_units, revenue_usd, monthly_avg
FROM title_years
ORDER BY monthly_avg DESC NULLS LAST, isbn_13, year, title, author, months_in_print, product_line, royaltied,
         public_domain_work, author_id, page_count, list_price
LIMIT 10
