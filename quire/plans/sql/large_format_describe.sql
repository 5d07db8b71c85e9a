SELECT measure, count, mean, std, min, p25, p50, p75, max FROM (
SELECT 0 AS pos, 'net_units' AS measure, count(net_units) AS count, avg(CAST(net_units AS DOUBLE)) AS mean,
       stddev_samp(CAST(net_units AS DOUBLE)) AS std, min(CAST(net_units AS DOUBLE)) AS min, quantile_cont(CAST(net_units AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(net_units AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(net_units AS DOUBLE), 0.75) AS p75,
       max(CAST(net_units AS DOUBLE)) AS max FROM large_format
UNION ALL
SELECT 1 AS pos, 'revenue_usd' AS measure, count(revenue_usd) AS count, avg(CAST(revenue_usd AS DOUBLE)) AS mean,
       stddev_samp(CAST(revenue_usd AS DOUBLE)) AS std, min(CAST(revenue_usd AS DOUBLE)) AS min, quantile_cont(CAST(revenue_usd AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(revenue_usd AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(revenue_usd AS DOUBLE), 0.75) AS p75,
       max(CAST(revenue_usd AS DOUBLE)) AS max FROM large_format
UNION ALL
SELECT 2 AS pos, 'monthly_avg' AS measure, count(monthly_avg) AS count, avg(CAST(monthly_avg AS DOUBLE)) AS mean,
       stddev_samp(CAST(monthly_avg AS DOUBLE)) AS std, min(CAST(monthly_avg AS DOUBLE)) AS min, quantile_cont(CAST(monthly_avg AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(monthly_avg AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(monthly_avg AS DOUBLE), 0.75) AS p75,
       max(CAST(monthly_avg AS DOUBLE)) AS max FROM large_format
) ORDER BY pos
