SELECT gvkey,
       (row_number() OVER (PARTITION BY gvkey ORDER BY datadate DESC, indfmt NULLS LAST))::INT AS position,
       datadate, indfmt, sale AS revenue, ni AS net_income, count(*) OVER (PARTITION BY gvkey) AS statements
FROM current_statements WHERE freq = 'A' AND gvkey IS NOT NULL AND datadate IS NOT NULL
QUALIFY position <= 5
