-- The last option quote of each key.
SELECT * EXCLUDE (seq, batch) FROM delivered_quotes
QUALIFY row_number() OVER (PARTITION BY secid, date, exdate, cp_flag, strike_price
                           ORDER BY batch DESC, seq DESC) = 1
