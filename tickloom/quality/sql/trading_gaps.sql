WITH steps AS (
    SELECT permno, lag(date) OVER (PARTITION BY permno ORDER BY date) AS last_seen, date AS next_seen
    FROM keyed_days
)
SELECT permno, last_seen, next_seen, count(*) AS missing_days
FROM steps JOIN (SELECT DISTINCT date FROM keyed_days) ON date > last_seen AND date < next_seen
GROUP BY ALL
