SELECT * FROM current_issues
