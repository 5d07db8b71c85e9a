SELECT product_line, count(*) AS products, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       coalesce(sum(monthly_avg), 0) AS monthly_avg
FROM public_domain WHERE product_line IS NOT NULL GROUP BY product_line
