SELECT cusip_id, trd_exctn_dt, trd_exctn_tm, entrd_vol_qt, rptd_pr, count(DISTINCT seq) AS reports,
       count(DISTINCT [side, trc_st]) AS variants,
       last(side ORDER BY batch, seq) AS kept_side, last(trc_st ORDER BY batch, seq) AS kept_status
FROM delivered_trades
GROUP BY cusip_id, trd_exctn_dt, trd_exctn_tm, entrd_vol_qt, rptd_pr HAVING variants > 1
