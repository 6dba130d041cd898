SELECT series_code, date, value, description AS series_name, name AS category
FROM usable_observations JOIN series_catalog USING (series_code)
WHERE kind = 'latest'
  AND (batch < 1 OR dataset = 'macro.rates' AND date BETWEEN DATE '2022-10-01' AND DATE '2023-09-01')
QUALIFY row_number() OVER (PARTITION BY series_code, date ORDER BY batch DESC, seq DESC, position DESC) = 1
