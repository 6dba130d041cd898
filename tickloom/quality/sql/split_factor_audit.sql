WITH steps AS (
    SELECT permno, date, lag(date) OVER history AS previous_date,
           lag(cfacshr) OVER history / cfacshr AS implied
    FROM keyed_days WHERE cfacshr > 0
    WINDOW history AS (PARTITION BY permno ORDER BY date)
)
SELECT s.permno, s.date, previous_date, implied, coalesce(product(1 + facshr), 1) AS reported,
       count(facshr) AS splits
FROM steps s LEFT JOIN current_distributions d
  ON d.permno = s.permno AND facshr <> 0 AND d.date > previous_date AND d.date <= s.date
GROUP BY s.permno, s.date, previous_date, implied
HAVING abs(implied - reported) > 0.001
