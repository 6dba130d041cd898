SELECT d.permno, date, ret, prc, vol
FROM keyed_days d SEMI JOIN keyed_spells s ON s.permno = d.permno AND date BETWEEN start AND last_day
