SELECT measure, count, mean, std, min, p05, p25, p50, p75, p95, max FROM (
SELECT 0 AS pos, 'months_in_print' AS measure, count(months_in_print) AS count, avg(CAST(months_in_print AS DOUBLE)) AS mean,
       stddev_samp(CAST(months_in_print AS DOUBLE)) AS std, min(CAST(months_in_print AS DOUBLE)) AS min, quantile_cont(CAST(months_in_print AS DOUBLE), 0.05) AS p05, quantile_cont(CAST(months_in_print AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(months_in_print AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(months_in_print AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(months_in_print AS DOUBLE), 0.95) AS p95,
       max(CAST(months_in_print AS DOUBLE)) AS max FROM frontlist
UNION ALL
SELECT 1 AS pos, 'page_count' AS measure, count(page_count) AS count, avg(CAST(page_count AS DOUBLE)) AS mean,
       stddev_samp(CAST(page_count AS DOUBLE)) AS std, min(CAST(page_count AS DOUBLE)) AS min, quantile_cont(CAST(page_count AS DOUBLE), 0.05) AS p05, quantile_cont(CAST(page_count AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(page_count AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(page_count AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(page_count AS DOUBLE), 0.95) AS p95,
       max(CAST(page_count AS DOUBLE)) AS max FROM frontlist
UNION ALL
SELECT 2 AS pos, 'list_price' AS measure, count(list_price) AS count, avg(CAST(list_price AS DOUBLE)) AS mean,
       stddev_samp(CAST(list_price AS DOUBLE)) AS std, min(CAST(list_price AS DOUBLE)) AS min, quantile_cont(CAST(list_price AS DOUBLE), 0.05) AS p05, quantile_cont(CAST(list_price AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(list_price AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(list_price AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(list_price AS DOUBLE), 0.95) AS p95,
       max(CAST(list_price AS DOUBLE)) AS max FROM frontlist
UNION ALL
SELECT 3 AS pos, 'net_units' AS measure, count(net_units) AS count, avg(CAST(net_units AS DOUBLE)) AS mean,
       stddev_samp(CAST(net_units AS DOUBLE)) AS std, min(CAST(net_units AS DOUBLE)) AS min, quantile_cont(CAST(net_units AS DOUBLE), 0.05) AS p05, quantile_cont(CAST(net_units AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(net_units AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(net_units AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(net_units AS DOUBLE), 0.95) AS p95,
       max(CAST(net_units AS DOUBLE)) AS max FROM frontlist
UNION ALL
SELECT 4 AS pos, 'revenue_usd' AS measure, count(revenue_usd) AS count, avg(CAST(revenue_usd AS DOUBLE)) AS mean,
       stddev_samp(CAST(revenue_usd AS DOUBLE)) AS std, min(CAST(revenue_usd AS DOUBLE)) AS min, quantile_cont(CAST(revenue_usd AS DOUBLE), 0.05) AS p05, quantile_cont(CAST(revenue_usd AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(revenue_usd AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(revenue_usd AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(revenue_usd AS DOUBLE), 0.95) AS p95,
       max(CAST(revenue_usd AS DOUBLE)) AS max FROM frontlist
UNION ALL
SELECT 5 AS pos, 'monthly_avg' AS measure, count(monthly_avg) AS count, avg(CAST(monthly_avg AS DOUBLE)) AS mean,
       stddev_samp(CAST(monthly_avg AS DOUBLE)) AS std, min(CAST(monthly_avg AS DOUBLE)) AS min, quantile_cont(CAST(monthly_avg AS DOUBLE), 0.05) AS p05, quantile_cont(CAST(monthly_avg AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(monthly_avg AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(monthly_avg AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(monthly_avg AS DOUBLE), 0.95) AS p95,
       max(CAST(monthly_avg AS DOUBLE)) AS max FROM frontlist
) ORDER BY pos
