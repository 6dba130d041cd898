WITH staged AS (
    SELECT 'stopped' AS stage, * FROM delivered_days WHERE batch < (SELECT max(batch) FROM stock_days)
    QUALIFY row_number() OVER (PARTITION BY permno, date ORDER BY batch DESC, seq DESC) = 1
    UNION ALL
    SELECT 'restarted', * FROM current_days
)
SELECT stage, permno, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       sum(vol) AS total_vol
FROM staged GROUP BY stage, permno
