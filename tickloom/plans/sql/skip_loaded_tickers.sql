WITH closes AS (SELECT * FROM delivered_days WHERE ticker IS NOT NULL AND date IS NOT NULL)
SELECT ticker, date, abs(prc) AS close, vol AS volume, batch >= 1 AS added
FROM closes WHERE batch < 1 OR ticker NOT IN (SELECT ticker FROM closes WHERE batch < 1)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY batch DESC, seq DESC) = 1
