SELECT freq, indfmt, count(*) AS statements, count(DISTINCT gvkey) AS companies
FROM current_statements WHERE freq IN ('A', 'Q') GROUP BY freq, indfmt
