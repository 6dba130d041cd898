-- Labelled observations of the batches in which their dataset has nothing unreadable.
SELECT checked_observations.*, dataset, description AS series_name, name AS category
FROM checked_observations JOIN series_catalog USING (series_code)
QUALIFY count(reason) OVER (PARTITION BY kind, dataset, batch) = 0 AND value_text IS DISTINCT FROM '.'
