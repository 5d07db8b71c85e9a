SELECT count(DISTINCT asin) AS distinct_asins, count(DISTINCT isbn) AS distinct_isbns,
       count(DISTINCT asin) + count(DISTINCT isbn) AS reported_total FROM ebook_sales
