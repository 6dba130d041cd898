WITH signals AS (
    SELECT permno, (month + to_months(ago::INT))::DATE AS holding,
           round(product(growth) FILTER (ago > 1), 9) AS signal
    FROM (SELECT *, unnest(range(1, 13)) AS ago FROM security_months WHERE growth IS NOT NULL)
    GROUP BY permno, holding HAVING count(*) = 12
), sorted AS (
    SELECT permno, holding AS month,
           (5 * (row_number() OVER (PARTITION BY holding ORDER BY signal, permno) - 1)
              // count(*) OVER (PARTITION BY holding) + 1)::INT AS quintile
    FROM signals
)
SELECT month, quintile, count(*) AS ranked, count(m.growth) AS held, avg(m.growth) AS growth
FROM sorted LEFT JOIN security_months m USING (permno, month) GROUP BY month, quintile HAVING held > 0
