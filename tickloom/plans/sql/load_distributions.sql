SELECT permno, date, distcd::SMALLINT AS distcd, divamt, facpr, facshr
FROM delivered_events
WHERE event = 'DIST'
  AND batch NOT IN (SELECT batch FROM bad_codes WHERE part = 'DIST' AND column_name = 'distcd')
QUALIFY row_number() OVER (PARTITION BY permno, date, distcd ORDER BY batch DESC, seq DESC) = 1
