WITH bars AS (
    SELECT *, abs(prc) AS price, if(prc <> 0 AND cfacshr > 0, abs(prc) / cfacshr, NULL) AS adjusted
    FROM keyed_days
), changes AS (
    SELECT *, adjusted / lag(adjusted) OVER history - 1 AS implied FROM bars
    WINDOW history AS (PARTITION BY permno ORDER BY date)
    QUALIFY date - lag(date) OVER history <= if(dayname(date) = 'Monday', 3, 1)
)
SELECT permno, date, 'low_above_high' AS rule, low AS found, high AS expected FROM bars WHERE low > high
UNION ALL
SELECT permno, date, 'open_outside_range', open, if(open < low, low, high)
FROM bars WHERE open < low OR open > high
UNION ALL
SELECT permno, date, 'close_outside_range', price, if(price < low, low, high)
FROM bars WHERE price < low OR price > high
UNION ALL
SELECT permno, date, 'return_mismatch', retx, implied FROM changes WHERE abs(retx - implied) > 0.001
