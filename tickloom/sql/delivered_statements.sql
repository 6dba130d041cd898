-- Statements with NaN as null.
SELECT seq, batch, freq, gvkey, datadate, indfmt,
       CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (seq, batch, freq, gvkey, datadate, indfmt)))
            THEN COLUMNS(* EXCLUDE (seq, batch, freq, gvkey, datadate, indfmt)) END
FROM fundamentals
