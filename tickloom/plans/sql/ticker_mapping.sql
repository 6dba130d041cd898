SELECT raw_ticker, if(ends_with(raw_ticker, '_old'), left(raw_ticker, -4), raw_ticker) AS ticker,
       ends_with(raw_ticker, '_old') AS is_delisted
FROM (SELECT DISTINCT ticker AS raw_ticker FROM stock_days WHERE ticker IS NOT NULL)
