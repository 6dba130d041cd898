SELECT permno, date, abs(prc) AS price, prc < 0 AS is_midpoint, abs(prc) * shrout * 1000 AS market_cap
FROM keyed_days
