-- Name records with NaN as null.
SELECT seq, batch, permno, namedt, ticker, comnam, ncusip,
       CASE WHEN NOT isnan(COLUMNS(['exchcd', 'shrcd', 'siccd']))
            THEN COLUMNS(['exchcd', 'shrcd', 'siccd']) END
FROM stock_names
