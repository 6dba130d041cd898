-- Typed observations and unreadable pages, each with what is wrong with it, if anything.
SELECT *, CASE WHEN date IS NULL OR kind = 'vintages' AND (realtime_start IS NULL OR realtime_end IS NULL)
               THEN 'date' WHEN value_text <> '.' AND value IS NULL THEN 'value' END AS reason
FROM (SELECT seq, batch, series_code, kind, position, value AS value_text,
             try_cast(regexp_extract(COLUMNS(['date', 'realtime_start', 'realtime_end']),
                                     '^\d{4}-\d{2}-\d{2}$') AS DATE),
             try_cast(regexp_extract(value, '^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE) AS value
      FROM text_observations)
UNION ALL BY NAME
SELECT seq, batch, series_code, kind, -1 AS position, 'page' AS reason
FROM json_pages WHERE kind IN ('latest', 'vintages') AND items IS NULL
