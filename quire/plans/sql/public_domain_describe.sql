SELECT measure, count, mean, std, min, p05, p25, p50, p75, p95, max FROM (
SELECT 0 AS pos, 'total_revenue' AS measure, count(total_revenue) AS count, avg(CAST(total_revenue AS DOUBLE)) AS mean,
       stddev_samp(CAST(total_revenue AS DOUBLE)) AS std, min(CAST(total_revenue AS DOUBLE)) AS min, quantile_cont(CAST(total_revenue AS DOUBLE), 0.05) AS p05, quantile_cont(CAST(total_revenue AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(total_revenue AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(total_revenue AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(total_revenue AS DOUBLE), 0.95) AS p95,
       max(CAST(total_revenue AS DOUBLE)) AS max FROM public_domain
UNION ALL
SELECT 1 AS pos, 'months_in_print' AS measure, count(months_in_print) AS count, avg(CAST(months_in_print AS DOUBLE)) AS mean,
       stddev_samp(CAST(months_in_print AS DOUBLE)) AS std, min(CAST(months_in_print AS DOUBLE)) AS min, quantile_cont(CAST(months_in_print AS DOUBLE), 0.05) AS p05, quantile_cont(CAST(months_in_print AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(months_in_print AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(months_in_print AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(months_in_print AS DOUBLE), 0.95) AS p95,
       max(CAST(months_in_print AS DOUBLE)) AS max FROM public_domain
UNION ALL
SELECT 2 AS pos, 'monthly_avg' AS measure, count(monthly_avg) AS count, avg(CAST(monthly_avg AS DOUBLE)) AS mean,
       stddev_samp(CAST(monthly_avg AS DOUBLE)) AS std, min(CAST(monthly_avg AS DOUBLE)) AS min, quantile_cont(CAST(monthly_avg AS DOUBLE), 0.05) AS p05, quantile_cont(CAST(monthly_avg AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(monthly_avg AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(monthly_avg AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(monthly_avg AS DOUBLE), 0.95) AS p95,
       max(CAST(monthly_avg AS DOUBLE)) AS max FROM public_domain
) ORDER BY pos
