SELECT permno, date, ret, dlret, total_ret, delisted FROM total_returns
