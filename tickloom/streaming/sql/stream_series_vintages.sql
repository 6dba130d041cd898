SELECT series_code, date, value, description AS series_name, name AS category, realtime_start, realtime_end
FROM current_vintages JOIN series_catalog USING (series_code) WHERE starts_with(dataset, 'macro.')
