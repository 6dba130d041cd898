SELECT (SELECT count(*) FROM current_spells) AS spells,
       (SELECT count(*) FROM current_spells WHERE ending IS NULL) AS current_members,
       count(*) AS daily_rows, min(date) AS first_date, max(date) AS last_date,
       (SELECT count(*) FROM current_distributions WHERE divamt > 0) AS dividends,
       (SELECT count(*) FROM current_distributions WHERE facshr <> 0) AS splits,
       (SELECT count(*) FROM current_statements WHERE freq = 'A') AS annual_statements,
       (SELECT count(DISTINCT gvkey) FROM current_statements WHERE freq = 'A') AS annual_companies,
       (SELECT count(*) FROM current_statements WHERE freq = 'Q') AS quarterly_statements,
       (SELECT count(DISTINCT gvkey) FROM current_statements WHERE freq = 'Q') AS quarterly_companies,
       (SELECT max(timestamp)::TIMESTAMP FROM run_log) AS last_run
FROM current_days
