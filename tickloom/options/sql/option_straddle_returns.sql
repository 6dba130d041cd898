WITH legs AS (
    SELECT * FROM keyed_quotes WHERE best_bid BETWEEN 0 AND best_offer
), straddles AS (
    SELECT secid, date, exdate, strike_price, c.delta, c.best_bid + p.best_bid AS bid,
           c.best_offer + p.best_offer AS offer
    FROM legs c JOIN legs p USING (secid, date, exdate, strike_price) WHERE c.cp_flag = 'C' AND p.cp_flag = 'P'
), bought AS (
    SELECT *, (SELECT min(q.date) FROM keyed_quotes q WHERE q.secid = s.secid AND q.date > s.date) AS exit_date
    FROM straddles s WHERE bid > 0 AND delta IS NOT NULL AND exdate - date >= 7
    QUALIFY row_number() OVER (PARTITION BY secid, date
                               ORDER BY abs(exdate - date - 30), exdate, round(abs(delta - 0.5), 6), strike_price) = 1
)
SELECT b.secid, b.date, b.exdate, b.strike_price, exit_date, (s.bid + s.offer) / (b.bid + b.offer) AS mid_growth,
       s.bid / b.offer AS net_growth
FROM bought b LEFT JOIN straddles s
  ON s.secid = b.secid AND s.date = exit_date AND s.exdate = b.exdate AND s.strike_price = b.strike_price
