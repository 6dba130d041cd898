WITH changes AS (
    SELECT *, value - lag(value) OVER history AS change,
           lag(value) OVER history - lag(value, 2) OVER history AS earlier
    FROM current_values WHERE value IS NOT NULL WINDOW history AS (PARTITION BY series_code ORDER BY date)
)
SELECT series_code, count(*) AS observations, max(date) AS last_date, arg_max(value, date) AS last_value,
       arg_max(value, date) + if(
           max(earlier) - min(earlier) < 1e-9,
           avg(change) FILTER (earlier IS NOT NULL),
           regr_intercept(change, earlier) + regr_slope(change, earlier) * arg_max(change, date)) AS forecast
FROM changes GROUP BY series_code HAVING count(*) >= 12
