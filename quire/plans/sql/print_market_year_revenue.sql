SELECT * FROM print_market_year
