WITH held AS (
    SELECT 'historical' AS universe, d.*
    FROM total_returns d SEMI JOIN keyed_spells s ON s.permno = d.permno AND date BETWEEN start AND last_day
    UNION ALL
    SELECT 'survivors', * FROM total_returns
    WHERE permno IN (SELECT permno FROM keyed_spells WHERE ending IS NULL)
), daily AS (
    SELECT universe, date, avg(total_ret) AS mean_ret, list(permno) AS permnos
    FROM held WHERE total_ret IS NOT NULL GROUP BY universe, date
)
SELECT year(date)::INT AS year, universe, len(list_distinct(flatten(list(permnos)))) AS securities,
       count(*) AS days, product(1 + mean_ret) AS growth
FROM daily GROUP BY ALL
