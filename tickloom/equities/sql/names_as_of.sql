SELECT d.permno, date, ret, prc, namedt, n.ticker, comnam, exchcd, shrcd, siccd, ncusip
FROM keyed_days d ASOF LEFT JOIN keyed_names n ON n.permno = d.permno AND date >= namedt
