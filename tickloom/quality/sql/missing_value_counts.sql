WITH counted AS (
    SELECT 'stock_days' AS source, count(*) AS row_count,
           count(COLUMNS(* EXCLUDE (seq, batch, ticker, exchange, open, high, low)))
    FROM current_days
    UNION ALL BY NAME
    SELECT 'bond_trades' AS source, count(*) AS row_count, count(COLUMNS(*)) FROM current_trades
    UNION ALL BY NAME
    SELECT 'treasury_days' AS source, count(*) AS row_count, count(COLUMNS(*)) FROM current_treasuries
    UNION ALL BY NAME
    SELECT 'option_quotes' AS source, count(*) AS row_count, count(COLUMNS(*)) FROM current_quotes
)
SELECT source, column_name, row_count, row_count - filled AS missing
FROM counted UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (source, row_count))))
