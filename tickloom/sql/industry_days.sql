-- Each industry's growth and market value per day.
SELECT date, if(siccd BETWEEN 0 AND 9999, floor(siccd / 100), -1)::INT AS industry, count(*) AS securities,
       1 + avg(ret) AS growth, sum(abs(prc) * shrout * 1000) AS market_cap
FROM keyed_days d ASOF LEFT JOIN keyed_names n ON n.permno = d.permno AND date >= namedt
WHERE ret IS NOT NULL GROUP BY ALL
