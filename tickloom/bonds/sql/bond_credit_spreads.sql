WITH bond_days AS (
    SELECT cusip_id, trd_exctn_dt, sum(yld_pt * entrd_vol_qt) / sum(entrd_vol_qt) AS bond_yield,
           (SELECT max(caldt) FROM curve_points WHERE caldt <= trd_exctn_dt) AS curve_day
    FROM keyed_trades WHERE trc_st = 'T' AND yld_pt IS NOT NULL AND entrd_vol_qt > 0
    GROUP BY cusip_id, trd_exctn_dt
)
SELECT cusip_id, trd_exctn_dt, bond_yield, rate AS treasury_yield, bond_yield - rate AS spread
FROM bond_days
LEFT JOIN issue_of_cusip ON cusip = cusip_id
LEFT JOIN curve_points ON caldt = if(maturity IS NULL, NULL, curve_day)
QUALIFY row_number() OVER (PARTITION BY cusip_id, trd_exctn_dt ORDER BY abs(tdmat - maturity), tdmat) = 1
