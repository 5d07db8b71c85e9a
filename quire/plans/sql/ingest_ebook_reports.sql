SELECT * FROM ebook_sales
