SELECT * FROM frontlist
