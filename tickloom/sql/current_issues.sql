-- The last row of each bond issue.
SELECT * EXCLUDE (seq, batch) FROM delivered_issues
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY batch DESC, seq DESC) = 1
