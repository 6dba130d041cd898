WITH history AS (
    SELECT * FROM current_vintages
    QUALIFY realtime_start = max(realtime_start) OVER (PARTITION BY series_code, date)
)
SELECT series_code, date,
       CASE WHEN h.date IS NULL THEN 'latest_only' WHEN l.date IS NULL THEN 'history_only'
            WHEN l.value IS DISTINCT FROM h.value THEN 'different' END AS problem,
       l.value AS latest_value, h.value AS history_value
FROM current_values l FULL JOIN history h USING (series_code, date)
WHERE problem IS NOT NULL AND series_code IN (SELECT series_code FROM series_pages WHERE kind = 'vintages')
