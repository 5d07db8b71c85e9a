SELECT * FROM frontlist_bounds
