SELECT permno, date, ret, retx, ret - retx AS income_ret FROM keyed_days
