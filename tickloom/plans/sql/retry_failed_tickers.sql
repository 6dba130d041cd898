WITH retried AS (
    SELECT DISTINCT ticker, timestamp::TIMESTAMP AS failed_at FROM run_log WHERE dataset = 'bars'
    QUALIFY timestamp = max(timestamp) OVER (PARTITION BY ticker) AND status = 'failed'
)
SELECT ticker, date, open, high, low, abs(prc) AS close, vol AS volume, failed_at
FROM delivered_days JOIN retried USING (ticker) WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY batch DESC, seq DESC) = 1
