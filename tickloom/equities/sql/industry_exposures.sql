WITH prices AS (
    SELECT * FROM accepted_observations WHERE kind = 'latest' AND dataset IN ('fx.spot', 'commodities.spot')
    QUALIFY row_number() OVER (PARTITION BY series_code, date ORDER BY batch DESC, seq DESC, position DESC) = 1
), changes AS (
    SELECT series_code, dataset, date, value / lag(value) OVER series - 1 AS change
    FROM prices WHERE value > 0
    WINDOW series AS (PARTITION BY series_code ORDER BY date)
    QUALIFY date - lag(date) OVER series <= 4
), fitted AS (
    SELECT industry, series_code, dataset, count(*) AS days, regr_slope(growth - 1, change) AS beta,
           corr(growth - 1, change) AS correlation,
           least(max(growth) - min(growth), max(change) - min(change)) >= 1e-9 AS varies
    FROM industry_days JOIN changes USING (date) GROUP BY ALL HAVING days >= 60
)
SELECT industry, series_code, dataset, days, if(varies, beta, NULL) AS beta, if(varies, correlation, NULL) AS correlation
FROM fitted
