-- Stock events with NaN as null.
SELECT seq, batch, event, permno, date,
       CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (seq, batch, event, permno, date)))
            THEN COLUMNS(* EXCLUDE (seq, batch, event, permno, date)) END
FROM stock_events
