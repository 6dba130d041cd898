SELECT known_on, series_code, date, value, realtime_start
FROM (SELECT *, unnest(['2021-12-31', '2022-12-31', '2023-06-30']::DATE[]) AS known_on FROM current_vintages)
WHERE known_on BETWEEN realtime_start AND realtime_end
QUALIFY realtime_start = max(realtime_start) OVER (PARTITION BY known_on, series_code, date)
