SELECT currency, count(*) AS lines, sum(royalty) AS royalty, min(period) AS first_period,
       max(period) AS last_period
FROM ebook_sales WHERE fx_status = 'unsupported' GROUP BY currency
