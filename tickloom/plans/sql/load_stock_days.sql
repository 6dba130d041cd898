SELECT permno, date, ret, retx, prc, vol, shrout, cfacshr, year(date)::INT AS year
FROM current_days WHERE year(date) >= 1985
