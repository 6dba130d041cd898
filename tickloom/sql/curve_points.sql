-- The mean government yield per day and maturity.
SELECT caldt, tdmat, (tdmat - caldt) / 365.25::DOUBLE AS term, avg(tdyld) AS rate
FROM current_treasuries
WHERE kycrspid IS NOT NULL AND tdyld IS NOT NULL AND tdmat > caldt
GROUP BY caldt, tdmat
