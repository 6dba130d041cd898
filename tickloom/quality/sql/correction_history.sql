WITH versions AS (
    SELECT permno, date, batch, ret, retx, prc, vol, shrout, cfacshr
    FROM delivered_days WHERE permno IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY permno, date, batch ORDER BY seq DESC) = 1
)
SELECT permno, date, batch, column_name, lag(batch) OVER history AS previous_batch,
       lag(new_value) OVER history AS old_value, new_value
FROM versions UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (ret, retx, prc, vol, shrout, cfacshr))
WINDOW history AS (PARTITION BY permno, date, column_name ORDER BY batch)
QUALIFY previous_batch IS NOT NULL AND old_value IS DISTINCT FROM new_value
