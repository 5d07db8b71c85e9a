SELECT * FROM frontlist_trimmed
