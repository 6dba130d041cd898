-- Current stock days without a null in the key.
SELECT * FROM current_days WHERE permno IS NOT NULL AND date IS NOT NULL
