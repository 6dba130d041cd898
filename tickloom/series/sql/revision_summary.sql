WITH observed AS (
    SELECT series_code, count(*) AS published, min(realtime_start) - date AS delay,
           last(value ORDER BY realtime_start) - first(value ORDER BY realtime_start) AS revision
    FROM current_vintages WHERE value IS NOT NULL GROUP BY series_code, date
)
SELECT series_code, count(*) AS observations, sum(published)::BIGINT AS vintages,
       count(*) FILTER (revision <> 0) AS revised, avg(abs(revision)) AS mean_abs_revision,
       max(abs(revision)) AS max_abs_revision, avg(delay) AS mean_lag_days
FROM observed GROUP BY series_code
