SELECT gvkey, datadate, indfmt, csho * prcc_f AS market_cap, market_cap / nullif(ni, 0) AS pe,
       market_cap / nullif(ceq, 0) AS pb, ni / nullif(ceq, 0) AS roe,
       (sale - cogs) / nullif(sale, 0) AS gross_margin, ni / nullif(sale, 0) AS net_margin
FROM current_statements WHERE freq = 'A'
