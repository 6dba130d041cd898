SELECT permno, namedt, ticker, comnam, exchcd::SMALLINT AS exchcd, shrcd::SMALLINT AS shrcd,
       siccd::SMALLINT AS siccd, ncusip
FROM delivered_names
WHERE batch NOT IN (SELECT batch FROM bad_codes WHERE source = 'stock_names')
QUALIFY row_number() OVER (PARTITION BY permno, namedt ORDER BY batch DESC, seq DESC) = 1
