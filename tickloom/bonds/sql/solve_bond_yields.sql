-- Halves the range of yields sixty times, from a point just outside it at either end.
WITH RECURSIVE bonds AS (
    SELECT cusip_id, trd_exctn_dt, trd_exctn_tm, entrd_vol_qt, rptd_pr, coupon,
           2 * (maturity - trd_exctn_dt) / 365.25::DOUBLE AS h, ceil(h)::INT AS n, h - n + 1 AS w
    FROM keyed_trades JOIN issue_of_cusip ON cusip = cusip_id
    WHERE trc_st = 'T' AND yld_pt IS NULL AND rptd_pr > 0 AND coupon >= 0 AND maturity > trd_exctn_dt
), halved AS (
    SELECT *, 45::DOUBLE AS y, 28::DOUBLE AS stride, 0 AS step FROM bonds
    UNION ALL
    SELECT * REPLACE (
        y + if(list_sum([coupon / 2 / pow(1 + y / 200, w + t) FOR t IN range(n)]) + 100 / pow(1 + y / 200, h)
               > rptd_pr + (1 - w) * coupon / 2, stride, -stride) AS y,
        stride / 2 AS stride, step + 1 AS step)
    FROM halved WHERE step < 60
)
SELECT cusip_id, trd_exctn_dt, trd_exctn_tm, entrd_vol_qt, rptd_pr,
       if(y BETWEEN -10 AND 100, y, NULL) AS solved_yield
FROM halved WHERE step = 60
