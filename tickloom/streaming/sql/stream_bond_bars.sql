WITH executed AS (
    SELECT DISTINCT cusip_id, trd_exctn_dt, try_cast(trd_exctn_tm AS TIME) AS moment, entrd_vol_qt, rptd_pr
    FROM delivered_trades
    WHERE trc_st = 'T' AND cusip_id IS NOT NULL AND trd_exctn_dt IS NOT NULL
      AND entrd_vol_qt > 0 AND rptd_pr > 0
      AND regexp_full_match(trd_exctn_tm, '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT cusip_id, trd_exctn_dt, hour(moment)::INT AS hour, count(*) AS trades, sum(entrd_vol_qt) AS volume,
       first(rptd_pr ORDER BY moment, rptd_pr) AS open, max(rptd_pr) AS high, min(rptd_pr) AS low,
       last(rptd_pr ORDER BY moment, rptd_pr) AS close
FROM executed GROUP BY ALL
