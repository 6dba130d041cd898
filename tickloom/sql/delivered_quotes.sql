-- Option quotes with NaN as null.
SELECT seq, batch, secid, date, exdate, cp_flag,
       CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (seq, batch, secid, date, exdate, cp_flag)))
            THEN COLUMNS(* EXCLUDE (seq, batch, secid, date, exdate, cp_flag)) END
FROM option_quotes
