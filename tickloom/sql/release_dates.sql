-- The valid dates in each readable list of releases.
SELECT DISTINCT seq, series_code,
       try_cast(regexp_extract(item ->> '$', '^\d{4}-\d{2}-\d{2}$') AS DATE) AS released
FROM (SELECT seq, series_code, unnest(items) AS item FROM json_pages WHERE kind = 'vintage_dates')
WHERE released IS NOT NULL
