SELECT source, id, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM (SELECT 'stock_days' AS source, permno::VARCHAR AS id, date FROM current_days
      UNION ALL SELECT 'bond_trades', cusip_id, trd_exctn_dt FROM current_trades
      UNION ALL SELECT 'treasury_days', kycrspid, caldt FROM current_treasuries
      UNION ALL SELECT 'option_quotes', secid::VARCHAR, date FROM current_quotes)
GROUP BY source, id
