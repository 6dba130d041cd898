SELECT permno, member_since, ticker, comnam, exchcd, shrcd, siccd
FROM (SELECT permno, min(start) AS member_since FROM keyed_spells WHERE ending IS NULL GROUP BY permno)
LEFT JOIN keyed_names USING (permno)
QUALIFY row_number() OVER (PARTITION BY permno ORDER BY namedt DESC) = 1
