SELECT DISTINCT * FROM delivered_quotes ORDER BY secid, date, exdate, cp_flag, strike_price, seq LIMIT 3
