SELECT isbn_13, count(*) AS lines, CAST(sum(net_units) AS BIGINT) AS net_units,
       CAST(sum(revenue_usd) AS DECIMAL(18,2)) AS revenue_usd,
       list_sort(list_distinct(list(year))) AS years
FROM enriched_print WHERE source_file IS NOT NULL AND catalog_row_no IS NULL GROUP BY isbn_13
