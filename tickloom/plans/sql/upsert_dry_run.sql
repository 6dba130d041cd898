WITH sides AS (
    SELECT batch >= 1 AS incoming, * EXCLUDE (seq, batch) FROM delivered_quotes WHERE year(date) >= 1996
    QUALIFY row_number() OVER (PARTITION BY batch >= 1, secid, date, exdate, cp_flag, strike_price
                               ORDER BY batch DESC, seq DESC) = 1
), actions AS (
    SELECT date,
           CASE WHEN count(*) = 1 THEN 'insert'
                WHEN count(DISTINCT [best_bid, best_offer, volume, open_interest, impl_volatility,
                                     delta, gamma, vega, theta]) = 1 THEN 'unchanged'
                ELSE 'update' END AS action
    FROM sides GROUP BY secid, date, exdate, cp_flag, strike_price HAVING bool_or(incoming)
)
SELECT year(date)::INT AS year, action, count(*) AS key_count FROM actions GROUP BY ALL
