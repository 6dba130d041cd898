SELECT *, year(trd_exctn_dt)::INT AS year FROM current_trades WHERE year(trd_exctn_dt) >= 2002
