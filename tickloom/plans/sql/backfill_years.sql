WITH dated AS (
    SELECT *, year(date)::INT AS year,
           if(year(date) <= 2021 AND min(batch) OVER (PARTITION BY year(date)) < 1, 1, 2) AS run
    FROM delivered_quotes WHERE year(date) >= 1996
), loaded AS (
    SELECT * FROM dated WHERE run = 2 OR batch < 1
    QUALIFY row_number() OVER (PARTITION BY secid, date, exdate, cp_flag, strike_price
                               ORDER BY batch DESC, seq DESC) = 1
)
SELECT year, run, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       sum(open_interest) AS open_interest
FROM loaded GROUP BY year, run
