SELECT rate_month AS period, upper(currency) AS currency, rate
FROM (UNPIVOT fx_rates ON gbp, eur, jpy, inr, cad, brl, mxn, aud INTO NAME currency VALUE rate)
