-- Every day with a price or a delisting, and its return including the delisting's.
SELECT permno, date, ret, dlret,
       CASE WHEN dlret IS NULL THEN ret WHEN ret IS NULL THEN dlret
            ELSE (1 + ret) * (1 + dlret) - 1 END AS total_ret,
       event IS NOT NULL AS delisted, abs(prc) * shrout * 1000 AS market_cap
FROM keyed_days FULL JOIN keyed_delistings USING (permno, date)
