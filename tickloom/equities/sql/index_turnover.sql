-- An entry is a first day that follows no member day; an exit is a last day that no member day follows.
WITH moves AS (
    SELECT permno, start AS moved, 1 AS entered FROM keyed_spells s
    WHERE start <= last_day AND NOT EXISTS (
        FROM keyed_spells o WHERE o.permno = s.permno AND s.start - 1 BETWEEN o.start AND o.last_day)
    UNION
    SELECT permno, ending, 0 FROM keyed_spells s
    WHERE start <= last_day AND last_day < DATE '9999-12-31' AND NOT EXISTS (
        FROM keyed_spells o WHERE o.permno = s.permno AND s.ending + 1 BETWEEN o.start AND o.last_day)
)
SELECT year(moved)::INT AS year, count(*) FILTER (entered = 1) AS entries, count(*) FILTER (entered = 0) AS exits
FROM moves GROUP BY ALL
