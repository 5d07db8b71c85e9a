SELECT * FROM asin_map
