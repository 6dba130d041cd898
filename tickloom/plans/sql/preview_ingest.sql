WITH stages(is_stored) AS (
    VALUES (true), (false)
), bars AS (
    SELECT * FROM delivered_days, stages
    WHERE (batch < 1 OR NOT is_stored) AND date BETWEEN DATE '2000-01-01' AND DATE '2025-12-31'
      AND permno IN (SELECT permno FROM index_spells spells WHERE spells.batch < 1 OR NOT is_stored
                     QUALIFY row_number() OVER (PARTITION BY permno, start ORDER BY batch DESC, seq DESC) = 1
                         AND start <= DATE '2025-12-31' AND (ending IS NULL OR ending >= DATE '2000-01-01'))
    QUALIFY row_number() OVER (PARTITION BY is_stored, exchange, ticker, date ORDER BY batch DESC, seq DESC) = 1
), actions AS (
    SELECT * FROM delivered_events, stages
    WHERE (batch < 1 OR NOT is_stored) AND event = 'DIST' AND date >= DATE '2000-01-01'
    QUALIFY row_number() OVER (PARTITION BY is_stored, permno, date, distcd ORDER BY batch DESC, seq DESC) = 1
), series AS (
    SELECT * FROM usable_observations JOIN series_catalog USING (series_code), stages
    WHERE kind = 'latest' AND (batch < 1 OR NOT is_stored AND dataset = 'macro.rates'
                                        AND date BETWEEN DATE '2022-10-01' AND DATE '2023-09-01')
    QUALIFY row_number() OVER (PARTITION BY is_stored, series_code, date
                               ORDER BY batch DESC, seq DESC, position DESC) = 1
), states(output, is_stored, date, identity, content) AS (
    SELECT 'bars', is_stored, date, [exchange, ticker], [open, high, low, abs(prc), vol] FROM bars
    UNION ALL SELECT 'dividends', is_stored, date, [permno::VARCHAR, (distcd + 0)::VARCHAR], [divamt]
    FROM actions WHERE divamt > 0
    UNION ALL SELECT 'splits', is_stored, date, [permno::VARCHAR, (distcd + 0)::VARCHAR], [facshr]
    FROM actions WHERE facshr <> 0
    UNION ALL SELECT 'series', is_stored, date, [series_code], [value] FROM series
), changes AS (
    SELECT output, date,
           CASE WHEN NOT bool_or(is_stored) THEN 'insert'
                WHEN count(DISTINCT content) > 1 THEN 'update'
                WHEN bool_and(is_stored) AND output IN ('dividends', 'splits') THEN 'delete'
                ELSE 'unchanged' END AS action
    FROM states GROUP BY output, date, identity
)
SELECT output, year(date)::INT AS year, action, count(*) AS key_count FROM changes GROUP BY ALL
