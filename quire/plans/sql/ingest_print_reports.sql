SELECT * FROM print_sales
