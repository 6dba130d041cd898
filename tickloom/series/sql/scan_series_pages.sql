SELECT series_code, date, value, description AS series_name, name AS category
FROM usable_observations JOIN series_catalog USING (series_code) WHERE kind = 'latest'
