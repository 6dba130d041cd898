-- The last government bond quote of each key.
SELECT * EXCLUDE (seq, batch) FROM delivered_treasuries
QUALIFY row_number() OVER (PARTITION BY kycrspid, caldt ORDER BY batch DESC, seq DESC) = 1
