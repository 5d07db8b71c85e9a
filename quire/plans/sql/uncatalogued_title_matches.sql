WITH sales AS (
  SELECT isbn_13, trim(left(trim(regexp_replace(upper(replace(title, 'ß', 'ss')), '[ \t\r\n]+', ' ', 'g')), 50)) AS title,
         trim(regexp_replace(upper(replace(author, 'ß', 'ss')), '[ \t\r\n]+', ' ', 'g')) AS author
  FROM print_sales WHERE isbn_13 IS NOT NULL AND isbn_13 NOT IN (SELECT isbn_13 FROM catalog WHERE isbn_13 IS NOT NULL)
),
entries AS (
  SELECT *, trim(left(trim(regexp_replace(upper(replace(title, 'ß', 'ss')), '[ \t\r\n]+', ' ', 'g')), 50)) AS clean_title,
         trim(regexp_replace(upper(replace(author_name, 'ß', 'ss')), '[ \t\r\n]+', ' ', 'g')) AS clean_author
  FROM catalog
)
SELECT s.isbn_13, c.row_no AS catalog_row_no, count(*) AS lines, c.isbn_13 AS catalog_isbn_13, c.product_id, c.title AS catalog_title
FROM sales s JOIN entries c ON s.title = c.clean_title AND s.author = c.clean_author
WHERE s.title <> '' AND s.author <> ''
GROUP BY ALL
