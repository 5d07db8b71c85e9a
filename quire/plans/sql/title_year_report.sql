SELECT * FROM title_years
