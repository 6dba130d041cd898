WITH traded AS (
    SELECT issuer_id, date_trunc('month', trd_exctn_dt)::DATE AS month, issue_id, principal_amt,
           count(*) AS reports, sum(entrd_vol_qt) AS amount
    FROM standing_trades JOIN issue_of_cusip ON cusip = cusip_id WHERE issuer_id IS NOT NULL GROUP BY ALL
)
SELECT issuer_id, month, count(*) AS bonds, sum(reports)::BIGINT AS trades, sum(amount) AS volume,
       sum(amount) FILTER (principal_amt > 0) / sum(principal_amt) FILTER (principal_amt > 0) AS turnover
FROM traded GROUP BY issuer_id, month
