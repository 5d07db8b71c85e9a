SELECT count(*) AS frontlist_rows, count(DISTINCT isbn_13) AS distinct_isbns,
       round_even(coalesce(sum(monthly_avg), 0) * 100, 0) / 100 AS monthly_avg_total FROM frontlist
