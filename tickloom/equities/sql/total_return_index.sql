WITH levels AS (
    SELECT permno, date,
           product(1 + greatest(coalesce(ret, 0), -1)) OVER (PARTITION BY permno ORDER BY date) AS level
    FROM keyed_days
)
SELECT *, greatest(1, max(level) OVER (PARTITION BY permno ORDER BY date)) AS peak, level / peak AS peak_ratio
FROM levels
