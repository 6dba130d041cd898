-- Total returns compounded by month.
SELECT permno, date_trunc('month', date)::DATE AS month, count(total_ret) AS days,
       product(1 + total_ret) AS growth,
       arg_max(market_cap, date) FILTER (market_cap > 0) AS end_cap
FROM total_returns GROUP BY ALL
