WITH numbered AS (
    SELECT permno, date, ret - avg(ret) OVER (PARTITION BY date) AS excess,
           row_number() OVER (PARTITION BY permno ORDER BY date) AS place
    FROM keyed_days
), anchors AS (
    SELECT permno, start, min(place) AS anchor
    FROM numbered JOIN keyed_spells USING (permno) WHERE date BETWEEN start AND start + 7 GROUP BY ALL
)
SELECT (place - anchor)::INT AS relative_day, count(*) AS events, 1 + avg(excess) AS excess_growth
FROM anchors JOIN numbered USING (permno) WHERE abs(place - anchor) <= 10 AND excess IS NOT NULL GROUP BY ALL
