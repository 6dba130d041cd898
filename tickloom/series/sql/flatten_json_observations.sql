SELECT seq, p.batch, p.series_code, p.kind, vintage_window, page_offset,
       if(items IS NULL, -1, position) AS position, date, value, realtime_start, realtime_end
FROM json_pages p LEFT JOIN text_observations USING (seq)
WHERE p.kind IN ('latest', 'vintages')
