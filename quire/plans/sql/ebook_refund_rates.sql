SELECT asin, CAST(sum(units_sold) AS BIGINT) AS units_sold, CAST(sum(units_refunded) AS BIGINT) AS units_refunded,
       CAST(sum(units_refunded) AS DOUBLE) / nullif(CAST(sum(units_sold) AS DOUBLE), 0) AS refund_rate
FROM ebook_sales WHERE asin IS NOT NULL GROUP BY asin
