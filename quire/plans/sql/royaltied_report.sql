SELECT * FROM royaltied_products
