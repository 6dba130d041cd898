SELECT exchange, ticker, date, if(ends_with(ticker, '_old'), left(ticker, -4), ticker) AS symbol,
       open, high, low, abs(prc) AS close, vol AS volume
FROM delivered_days
WHERE date BETWEEN DATE '2000-01-01' AND DATE '2025-12-31'
  AND permno IN (SELECT permno FROM keyed_spells
                 WHERE start <= DATE '2025-12-31' AND last_day >= DATE '2000-01-01')
QUALIFY row_number() OVER (PARTITION BY exchange, ticker, date ORDER BY batch DESC, seq DESC) = 1
