SELECT * FROM enriched_ebook
