SELECT catalog_row_no, isbn_13, product_id, catalog_title, product_line, months_in_print
FROM enriched_print WHERE source_file IS NULL
