SELECT source_file, sheet, row_no, asin, units_sold, units_refunded, reported_net_units,
       reported_net_units - computed_net_units AS difference
FROM ebook_sales WHERE reported_net_units <> computed_net_units
