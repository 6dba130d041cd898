WITH reports AS (
    SELECT *, dense_rank() OVER (ORDER BY cusip_id, trd_exctn_dt, trd_exctn_tm, entrd_vol_qt, rptd_pr, side)
           AS trade
    FROM delivered_trades
)
SELECT c.seq AS cancel_seq, c.cusip_id, c.trd_exctn_dt, c.trc_st,
       last(t.seq ORDER BY t.batch, t.seq) FILTER (t.trc_st = 'T' AND (t.batch, t.seq) < (c.batch, c.seq))
       AS trade_seq
FROM reports c JOIN reports t USING (trade) WHERE c.trc_st IN ('C', 'R') GROUP BY ALL
