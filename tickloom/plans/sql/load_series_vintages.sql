SELECT dataset, series_code, date, value, series_name, category, realtime_start, realtime_end
FROM accepted_observations WHERE kind = 'vintages' AND starts_with(dataset, 'macro.')
QUALIFY row_number() OVER (PARTITION BY series_code, date, realtime_start
                           ORDER BY batch DESC, seq DESC, position DESC) = 1
