WITH paired AS (
    SELECT permno, ret, avg(ret) OVER (PARTITION BY date) AS market FROM keyed_days WHERE ret IS NOT NULL
), lines AS (
    SELECT permno, count(*) AS days,
           if(min(market) < max(market), regr_intercept(ret, market), NULL) AS alpha,
           if(min(market) < max(market), regr_slope(ret, market), NULL) AS beta
    FROM paired GROUP BY permno HAVING count(*) >= 60
)
SELECT permno, days, alpha, beta,
       sqrt(sum(pow(ret - alpha - beta * market, 2)) / (days - 2)) AS residual_volatility
FROM lines JOIN paired USING (permno) GROUP BY permno, days, alpha, beta
