-- Stock days with NaN as null.
SELECT seq, batch, permno, date, ticker, exchange,
       CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (seq, batch, permno, date, ticker, exchange)))
            THEN COLUMNS(* EXCLUDE (seq, batch, permno, date, ticker, exchange)) END
FROM stock_days
