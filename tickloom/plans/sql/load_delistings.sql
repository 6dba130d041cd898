SELECT permno, date AS dlstdt, dlstcd::SMALLINT AS dlstcd, dlret, dlprc
FROM delivered_events
WHERE event = 'DELIST'
  AND batch NOT IN (SELECT batch FROM bad_codes WHERE part = 'DELIST' AND column_name = 'dlstcd')
QUALIFY row_number() OVER (PARTITION BY permno, date ORDER BY batch DESC, seq DESC) = 1
