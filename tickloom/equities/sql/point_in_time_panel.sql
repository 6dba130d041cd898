SELECT d.permno, date, total_ret, market_cap, delisted, ticker, comnam
FROM total_returns d ASOF LEFT JOIN keyed_names n ON n.permno = d.permno AND date >= namedt
WHERE EXISTS (FROM keyed_spells s WHERE s.permno = d.permno AND date BETWEEN start AND last_day)
