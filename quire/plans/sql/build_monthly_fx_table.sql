SELECT CAST(g.period AS DATE) AS period, c.currency, q.quote_date, q.usd_per_unit AS rate
FROM (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2025-03-01', INTERVAL 1 MONTH)) AS period) g
CROSS JOIN (SELECT unnest(['GBP','EUR','JPY','INR','CAD','BRL','MXN','AUD']) AS currency) c
ASOF LEFT JOIN fx_quotes q ON q.currency = c.currency AND q.quote_date <= CAST(g.period AS DATE)
