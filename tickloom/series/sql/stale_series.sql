WITH steps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY series_code ORDER BY date) AS step FROM current_values
), reached AS (
    SELECT max(date) AS day
    FROM (SELECT * FROM steps QUALIFY step <= least(366, 7 + 3 * median(step) OVER (PARTITION BY series_code)))
    GROUP BY series_code
), rhythms AS (
    SELECT series_code, as_of, max(date) FILTER (date <= as_of) AS last_date,
           median(step) FILTER (date <= as_of) AS step_days, count(*) FILTER (date > as_of) AS later_dates
    FROM (SELECT *, (SELECT quantile_disc(day, 0.9) FROM reached) AS as_of FROM steps)
    GROUP BY ALL
)
SELECT series_code, dataset, last_date, step_days, later_dates, (as_of - last_date)::INT AS days_behind,
       last_date IS NULL OR days_behind > 7 + 3 * coalesce(step_days, 0) AS stale
FROM series_catalog LEFT JOIN rhythms USING (series_code)
