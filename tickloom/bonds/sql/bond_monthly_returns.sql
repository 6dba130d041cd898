WITH closes AS (
    SELECT cusip_id, date_trunc('month', trd_exctn_dt)::DATE AS month, trd_exctn_dt AS price_date, coupon,
           sum(rptd_pr * entrd_vol_qt) / sum(entrd_vol_qt) AS price, 2 * (maturity - trd_exctn_dt) / 365.25 AS half_years
    FROM standing_trades JOIN issue_of_cusip ON cusip = cusip_id
    WHERE coupon >= 0 AND maturity > trd_exctn_dt
    GROUP BY cusip_id, trd_exctn_dt, coupon, maturity
), months AS (
    SELECT *, ceil(half_years) AS payments, price + (payments - half_years) * coupon / 2 AS full_price FROM closes
    QUALIFY row_number() OVER (PARTITION BY cusip_id, month ORDER BY price_date DESC) = 1
)
SELECT now.cusip_id, now.month, now.price_date, now.price, now.full_price,
       now.coupon / 2 * (before.payments - now.payments) AS coupons,
       (now.full_price + coupons) / before.full_price AS growth
FROM months now LEFT JOIN months before ON before.cusip_id = now.cusip_id AND last_day(before.month) + 1 = now.month
