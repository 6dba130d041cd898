-- The last statement of each frequency and key.
SELECT * FROM delivered_statements
QUALIFY row_number() OVER (PARTITION BY freq, gvkey, datadate, indfmt ORDER BY batch DESC, seq DESC) = 1
