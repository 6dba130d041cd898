WITH points AS (
    SELECT secid, date, (exdate - date)::INT AS term, impl_volatility
    FROM keyed_quotes WHERE cp_flag = 'C' AND exdate > date AND delta IS NOT NULL AND impl_volatility > 0
    QUALIFY row_number() OVER (PARTITION BY secid, date, exdate
                               ORDER BY round(abs(delta - 0.5), 6), strike_price) = 1
), near AS (
    SELECT DISTINCT ON (secid, date) * FROM points WHERE term <= 30 ORDER BY term DESC
), far AS (
    SELECT DISTINCT ON (secid, date) * FROM points WHERE term >= 30 ORDER BY term
)
SELECT secid, date, near.term AS near_days, far.term AS far_days,
       CASE WHEN near.term < far.term
            THEN (near.impl_volatility * (far.term - 30) + far.impl_volatility * (30 - near.term))
                 / (far.term - near.term)
            ELSE coalesce(near.impl_volatility, far.impl_volatility) END AS volatility
FROM near FULL JOIN far USING (secid, date)
