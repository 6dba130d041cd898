SELECT permno, date, abs(prc) / nullif(cfacshr, 0) AS adj_price, vol * cfacshr AS adj_volume,
       shrout * cfacshr AS adj_shares
FROM keyed_days
