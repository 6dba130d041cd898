-- The issue that speaks for each bond code.
SELECT * FROM current_issues WHERE issue_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cusip ORDER BY issue_id) = 1
