-- Each side of a trade whose last report is valid and usable.
SELECT cusip_id, trd_exctn_dt, trd_exctn_tm, entrd_vol_qt, rptd_pr, side, yld_pt, asof_cd
FROM delivered_trades
WHERE cusip_id IS NOT NULL AND trd_exctn_dt IS NOT NULL AND entrd_vol_qt > 0 AND rptd_pr > 0
QUALIFY row_number() OVER (PARTITION BY cusip_id, trd_exctn_dt, trd_exctn_tm, entrd_vol_qt, rptd_pr, side
                           ORDER BY batch DESC, seq DESC) = 1
    AND trc_st = 'T'
