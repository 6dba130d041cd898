-- The observations of readable pages, as text.
SELECT * EXCLUDE (item), item ->> 'date' AS date, item ->> 'value' AS value,
       item ->> 'realtime_start' AS realtime_start, item ->> 'realtime_end' AS realtime_end
FROM (SELECT seq, batch, series_code, kind, (generate_subscripts(items, 1) - 1)::INT AS position,
             unnest(items) AS item
      FROM json_pages WHERE kind IN ('latest', 'vintages'))
