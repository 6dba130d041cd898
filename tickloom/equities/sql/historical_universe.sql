SELECT permno, date, ret, prc, vol FROM keyed_days
WHERE permno IN (SELECT permno FROM keyed_spells
                 WHERE start <= DATE '2022-12-31' AND last_day >= DATE '2022-01-01')
