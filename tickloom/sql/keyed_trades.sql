-- Current trades without a null in the key.
SELECT * FROM current_trades
WHERE COLUMNS(['cusip_id', 'trd_exctn_dt', 'trd_exctn_tm', 'entrd_vol_qt', 'rptd_pr']) IS NOT NULL
