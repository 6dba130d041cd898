WITH changes AS (
    SELECT * FROM keyed_days WHERE shrout > 0
    QUALIFY shrout IS DISTINCT FROM lag(shrout) OVER (PARTITION BY permno ORDER BY date)
)
SELECT permno, date AS valid_from, lead(date) OVER (PARTITION BY permno ORDER BY date) - 1 AS valid_to,
       shrout * 1000 AS shares, abs(prc) * shrout * 1000 AS market_cap
FROM changes
