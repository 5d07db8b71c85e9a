SELECT author_id, channel, currency, title, product, units, revenue_usd
FROM channel_lines WHERE year = 2024 AND author_id IN (SELECT author_id FROM authors)
