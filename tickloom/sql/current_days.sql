-- The last stock day of each key.
SELECT * FROM delivered_days
QUALIFY row_number() OVER (PARTITION BY permno, date ORDER BY batch DESC, seq DESC) = 1
