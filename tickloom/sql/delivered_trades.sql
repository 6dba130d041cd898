-- Trade reports with NaN as null.
SELECT seq, batch, cusip_id, trd_exctn_dt, trd_exctn_tm,
       CASE WHEN NOT isnan(COLUMNS(['entrd_vol_qt', 'rptd_pr', 'yld_pt']))
            THEN COLUMNS(['entrd_vol_qt', 'rptd_pr', 'yld_pt']) END,
       side, asof_cd, trc_st
FROM bond_trades
