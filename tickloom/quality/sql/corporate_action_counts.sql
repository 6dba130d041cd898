SELECT permno, count(*) AS events,
       count(*) FILTER (divamt > 0) AS dividends, count(*) FILTER (facshr <> 0) AS splits,
       max(date) FILTER (divamt > 0) AS last_dividend, max(date) FILTER (facshr <> 0) AS last_split
FROM current_distributions GROUP BY permno
