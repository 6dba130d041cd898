SELECT * FROM current_vintages
QUALIFY realtime_start = max(realtime_start) OVER (PARTITION BY series_code, date)
