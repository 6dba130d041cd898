WITH members AS (
    SELECT permno FROM keyed_spells WHERE start <= DATE '2023-06-30' AND last_day >= DATE '2022-01-01'
), bars AS (
    SELECT * FROM delivered_days
    WHERE date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30' AND permno IN (SELECT permno FROM members)
    QUALIFY row_number() OVER (PARTITION BY exchange, ticker, date ORDER BY batch DESC, seq DESC) = 1
), actions AS (
    SELECT * FROM current_distributions
    WHERE date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30' AND permno IN (SELECT permno FROM members)
), stored(output, id, date, amount) AS (
    SELECT 'membership', permno::VARCHAR, start, NULL::DOUBLE FROM current_spells
    UNION ALL SELECT 'bars', ticker, date, prc FROM bars
    UNION ALL SELECT DISTINCT 'tickers', ticker, NULL::DATE, NULL::DOUBLE FROM bars WHERE ticker IS NOT NULL
    UNION ALL SELECT 'dividends', permno::VARCHAR, date, divamt FROM actions WHERE divamt > 0
    UNION ALL SELECT 'splits', permno::VARCHAR, date, facshr FROM actions WHERE facshr <> 0
    UNION ALL SELECT 'annual', gvkey, datadate, sale FROM stored_annual
    UNION ALL SELECT 'quarterly', gvkey, datadate, saleq FROM stored_quarterly
    UNION ALL SELECT 'ratios', gvkey, datadate, csho * prcc_f FROM stored_annual
    UNION ALL SELECT 'series', series_code, date, value FROM accepted_observations
    WHERE kind = 'latest' AND date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
    QUALIFY row_number() OVER (PARTITION BY series_code, date ORDER BY batch DESC, seq DESC, position DESC) = 1
)
SELECT output, id, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date, sum(abs(amount)) AS total
FROM stored GROUP BY ALL
