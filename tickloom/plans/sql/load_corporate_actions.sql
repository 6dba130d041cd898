SELECT 'dividend' AS kind, permno, date, distcd, divamt AS amount
FROM current_distributions WHERE date >= DATE '2000-01-01' AND divamt > 0
UNION ALL
SELECT 'split', permno, date, distcd, facshr
FROM current_distributions WHERE date >= DATE '2000-01-01' AND facshr <> 0
