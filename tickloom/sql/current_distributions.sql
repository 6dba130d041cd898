-- The last distribution of each key.
SELECT * FROM delivered_events WHERE event = 'DIST'
QUALIFY row_number() OVER (PARTITION BY permno, date, distcd ORDER BY batch DESC, seq DESC) = 1
