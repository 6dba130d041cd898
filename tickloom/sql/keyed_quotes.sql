-- Current calls and puts without a null in the key.
SELECT * FROM current_quotes
WHERE cp_flag IN ('C', 'P') AND COLUMNS(['secid', 'date', 'exdate', 'strike_price']) IS NOT NULL
