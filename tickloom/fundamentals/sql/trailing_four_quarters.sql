WITH quarterly AS (SELECT * FROM current_statements WHERE freq = 'Q'),
summed AS (
    SELECT gvkey, q.datadate, indfmt, count(*) AS quarters,
           if(count(*) = 4 AND count(w.saleq) = 4, sum(w.saleq), NULL) AS trailing_sales,
           if(count(*) = 4 AND count(w.niq) = 4, sum(w.niq), NULL) AS trailing_income
    FROM quarterly q JOIN quarterly w USING (gvkey, indfmt)
    WHERE w.datadate BETWEEN date_trunc('month', q.datadate) - INTERVAL 11 MONTH AND q.datadate
    GROUP BY gvkey, q.datadate, indfmt
)
SELECT summed.*, sale AS annual_sales, ni AS annual_income
FROM summed LEFT JOIN (SELECT * FROM current_statements WHERE freq = 'A') USING (gvkey, datadate, indfmt)
