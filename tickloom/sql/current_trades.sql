-- The last report of each trade key.
SELECT * EXCLUDE (seq, batch) FROM delivered_trades
QUALIFY row_number() OVER (PARTITION BY cusip_id, trd_exctn_dt, trd_exctn_tm, entrd_vol_qt, rptd_pr
                           ORDER BY batch DESC, seq DESC) = 1
