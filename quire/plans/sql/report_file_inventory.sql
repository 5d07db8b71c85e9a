SELECT 'print' AS channel, source_file,
       make_date(TRY_CAST(regexp_replace(regexp_extract(source_file, '([^/]*?)(\.[^./]*)?$', 1), '(UK|GC)$', '') AS INTEGER), 1, 1) AS period,
       count(*) AS lines, count(*) - 1 AS data_lines, max(loaded_at) AS loaded_at
FROM print_report_lines GROUP BY source_file
UNION ALL
SELECT 'ebook', source_file,
       CAST(strptime(string_split_regex(trim(max(banner)), '\s+')[1] || ' ' || string_split_regex(trim(max(banner)), '\s+')[2], '%B %Y') AS DATE),
       count(*), count(*) FILTER (WHERE sheet IN (0, 2)), max(loaded_at)
FROM ebook_report_lines GROUP BY source_file
