-- Current index spells without a null in the key; an open one lasts for ever.
SELECT *, coalesce(ending, DATE '9999-12-31') AS last_day
FROM current_spells WHERE permno IS NOT NULL AND start IS NOT NULL
