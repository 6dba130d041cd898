WITH month_ends AS (
    SELECT last_day(DATE '2021-01-01' + to_months(number::INT)) AS month_end FROM range(36) numbers(number)
)
SELECT series_code, month_end, date, value, (month_end - date)::INT AS age_days
FROM current_vintages JOIN month_ends ON month_end BETWEEN realtime_start AND realtime_end
WHERE value IS NOT NULL AND date <= month_end
QUALIFY row_number() OVER (PARTITION BY series_code, month_end ORDER BY date DESC, realtime_start DESC) = 1
