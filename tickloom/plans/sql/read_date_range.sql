SELECT permno, date, ret, retx, prc, vol, shrout, cfacshr
FROM current_days WHERE date BETWEEN DATE '2022-11-15' AND DATE '2023-02-14'
