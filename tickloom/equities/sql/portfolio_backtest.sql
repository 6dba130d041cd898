WITH held AS (
    SELECT formed.permno, last_day(formed.month) + 1 AS month, greatest(coalesce(next.growth, 1), 0) AS growth
    FROM security_months formed
    LEFT JOIN security_months next ON next.permno = formed.permno AND next.month = last_day(formed.month) + 1
    WHERE formed.end_cap IS NOT NULL AND formed.month < (SELECT max(month) FROM security_months)
      AND EXISTS (SELECT 1 FROM keyed_spells s
                  WHERE s.permno = formed.permno AND last_day(formed.month) BETWEEN s.start AND s.last_day)
      AND NOT EXISTS (SELECT 1 FROM keyed_delistings d
                      WHERE d.permno = formed.permno AND d.date <= last_day(formed.month))
), weights AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY month) AS starting,
           coalesce(growth / nullif(sum(growth) OVER (PARTITION BY month), 0), 0) AS ending
    FROM held
), traded AS (
    SELECT coalesce(now.month, last_day(before.month) + 1) AS month,
           sum(abs(coalesce(now.starting, 0) - coalesce(before.ending, 0))) AS turnover
    FROM weights now FULL JOIN weights before ON now.permno = before.permno AND now.month = last_day(before.month) + 1
    GROUP BY 1
), results AS (
    SELECT month, count(*) AS holdings, avg(growth) AS gross_growth, turnover,
           gross_growth * (1 - 0.001 * turnover) AS net_growth
    FROM held JOIN traded USING (month) GROUP BY month, turnover
)
SELECT *, product(net_growth) OVER (ORDER BY month) AS wealth FROM results
