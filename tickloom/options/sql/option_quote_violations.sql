WITH kept AS (
    SELECT secid, date, exdate, cp_flag, strike_price, best_bid, best_offer
    FROM keyed_quotes WHERE best_bid IS NOT NULL AND best_offer IS NOT NULL
)
SELECT secid, date, exdate, cp_flag, strike_price, 'crossed' AS rule, best_bid, best_offer AS bound
FROM kept WHERE best_bid > best_offer
UNION ALL
SELECT secid, date, exdate, cp_flag, q.strike_price, 'strike_order', q.best_bid, min(p.best_offer)
FROM kept q JOIN kept p USING (secid, date, exdate, cp_flag)
WHERE if(cp_flag = 'C', p.strike_price < q.strike_price, p.strike_price > q.strike_price)
  AND q.best_bid > p.best_offer
GROUP BY ALL
