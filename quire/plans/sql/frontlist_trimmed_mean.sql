SELECT count(*) AS row_count, avg(monthly_avg) AS trimmed_mean FROM frontlist_trimmed
