SELECT * FROM direct_i
