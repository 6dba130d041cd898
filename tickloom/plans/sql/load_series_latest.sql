SELECT dataset, series_code, date, value, series_name, category
FROM accepted_observations WHERE kind = 'latest'
QUALIFY row_number() OVER (PARTITION BY series_code, date ORDER BY batch DESC, seq DESC, position DESC) = 1
