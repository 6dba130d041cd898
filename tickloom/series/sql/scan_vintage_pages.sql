SELECT series_code, date, value, description AS series_name, name AS category, realtime_start, realtime_end
FROM usable_observations JOIN series_catalog USING (series_code)
WHERE kind = 'vintages' AND starts_with(dataset, 'macro.')
