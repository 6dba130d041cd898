SELECT cusip_id, trd_exctn_dt, count(*) AS trades, sum(entrd_vol_qt) AS volume,
       min(rptd_pr) AS low, max(rptd_pr) AS high, sum(rptd_pr * entrd_vol_qt) / sum(entrd_vol_qt) AS price,
       sum(rptd_pr * entrd_vol_qt) FILTER (side = 'B') / sum(entrd_vol_qt) FILTER (side = 'B') AS buy_price,
       sum(rptd_pr * entrd_vol_qt) FILTER (side = 'S') / sum(entrd_vol_qt) FILTER (side = 'S') AS sell_price
FROM standing_trades GROUP BY cusip_id, trd_exctn_dt
