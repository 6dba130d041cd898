WITH lagged AS (
    SELECT permno, date, ret, lag(abs(prc) * shrout) OVER (PARTITION BY permno ORDER BY date) AS weight
    FROM keyed_days
)
SELECT date, count(*) AS members, count(*) FILTER (weight > 0) AS weighted, 1 + avg(ret) AS equal_growth,
       1 + sum(weight * ret) FILTER (weight > 0) / sum(weight) FILTER (weight > 0) AS value_growth
FROM lagged d SEMI JOIN keyed_spells s ON s.permno = d.permno AND date BETWEEN start AND last_day
WHERE ret IS NOT NULL GROUP BY date
