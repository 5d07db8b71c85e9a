SELECT key_type, key_value, count(*) AS row_count, min(row_no) AS first_row_no,
       list_sort(list(row_no)) AS row_nos
FROM (SELECT 'isbn_13' AS key_type, CAST(isbn_13 AS VARCHAR) AS key_value, row_no FROM catalog WHERE isbn_13 IS NOT NULL
      UNION ALL SELECT 'asin', asin, row_no FROM catalog WHERE asin IS NOT NULL)
GROUP BY key_type, key_value HAVING count(*) >= 2
