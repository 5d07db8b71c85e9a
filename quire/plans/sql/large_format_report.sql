SELECT * FROM large_format
