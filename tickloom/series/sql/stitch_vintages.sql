WITH paired AS (
    SELECT *, lag(value) OVER history AS previous_value, lag(realtime_end) OVER history AS previous_end
    FROM current_vintages WINDOW history AS (PARTITION BY series_code, date ORDER BY realtime_start)
), marked AS (
    SELECT *, value IS DISTINCT FROM previous_value OR EXISTS (
               FROM release_dates r
               WHERE r.series_code = p.series_code AND released > previous_end AND released < realtime_start
           ) AS breaks
    FROM paired p
), runs AS (
    SELECT *, sum(breaks::INT) OVER (PARTITION BY series_code, date ORDER BY realtime_start) AS run FROM marked
)
SELECT series_code, date, min(realtime_start) AS realtime_start, max(realtime_end) AS realtime_end, value,
       count(*) AS pieces
FROM runs GROUP BY series_code, date, run, value
