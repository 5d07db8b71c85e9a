SELECT * FROM enriched_print
