-- The normal equations of the centred terms x and x squared, solved by Cramer's rule.
WITH kept AS (
    SELECT *, delta + if(cp_flag = 'C', -0.5, 0.5) AS x FROM keyed_quotes
    WHERE exdate > date AND impl_volatility > 0 AND if(cp_flag = 'C', delta, -delta) BETWEEN 0.05 AND 0.95
), sums AS (
    SELECT secid, date, exdate, count(*) AS quotes,
           avg(x) AS m1, avg(x * x) AS m2, avg(impl_volatility) AS my,
           var_pop(x) AS s11, covar_pop(x, x * x) AS s12, var_pop(x * x) AS s22,
           covar_pop(x, impl_volatility) AS s1y, covar_pop(x * x, impl_volatility) AS s2y
    FROM kept GROUP BY secid, date, exdate HAVING count(DISTINCT delta) FILTER (cp_flag = 'C') >= 4
)
SELECT secid, date, exdate, quotes, my - skew * m1 - curvature * m2 AS level, skew, curvature
FROM (SELECT *, (s1y * s22 - s2y * s12) / (s11 * s22 - s12 * s12) AS skew,
             (s2y * s11 - s1y * s12) / (s11 * s22 - s12 * s12) AS curvature
      FROM sums)
