SELECT channel, source_file, period_end, loaded_at,
       CAST(floor(epoch(loaded_at - CAST(period_end AS TIMESTAMP)) / 86400) AS INTEGER) AS days_late
FROM (SELECT *, CASE channel WHEN 'print' THEN CAST(period + INTERVAL 1 YEAR AS DATE)
                             ELSE CAST(period + INTERVAL 1 MONTH AS DATE) END AS period_end
      FROM (SELECT 'print' AS channel, source_file,
                   make_date(TRY_CAST(regexp_replace(regexp_extract(source_file, '([^/]*?)(\.[^./]*)?$', 1), '(UK|GC)$', '') AS INTEGER), 1, 1) AS period,
                   max(loaded_at) AS loaded_at
            FROM print_report_lines GROUP BY source_file
            UNION ALL
            SELECT 'ebook', source_file,
                   CAST(strptime(string_split_regex(trim(max(banner)), '\s+')[1] || ' ' || string_split_regex(trim(max(banner)), '\s+')[2], '%B %Y') AS DATE),
                   max(loaded_at)
            FROM ebook_report_lines GROUP BY source_file))
WHERE floor(epoch(loaded_at - CAST(period_end AS TIMESTAMP)) / 86400) > 45
