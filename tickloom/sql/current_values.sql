-- The last newest-value observation of each series and date.
SELECT series_code, date, value FROM usable_observations WHERE kind = 'latest'
QUALIFY row_number() OVER (PARTITION BY series_code, date ORDER BY batch DESC, seq DESC, position DESC) = 1
