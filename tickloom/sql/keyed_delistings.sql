-- Current delistings without a null in the key.
SELECT * FROM delivered_events WHERE event = 'DELIST' AND permno IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY permno, date ORDER BY batch DESC, seq DESC) = 1
