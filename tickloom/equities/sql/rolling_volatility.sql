SELECT permno, date, count(ret) OVER recent AS returns,
       CASE WHEN count(ret) OVER recent >= 20 THEN stddev_samp(ret) OVER recent * sqrt(252) END AS volatility,
       avg(abs(prc) * vol) OVER recent AS traded_value
FROM keyed_days
WINDOW recent AS (PARTITION BY permno ORDER BY date ROWS 59 PRECEDING)
