-- The last observation of each series, date and day of publication.
SELECT series_code, date, value, realtime_start, realtime_end FROM usable_observations WHERE kind = 'vintages'
QUALIFY row_number() OVER (PARTITION BY series_code, date, realtime_start
                           ORDER BY batch DESC, seq DESC, position DESC) = 1
