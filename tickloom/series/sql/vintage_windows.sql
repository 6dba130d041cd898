WITH newest AS (
    SELECT seq FROM json_pages WHERE kind = 'vintage_dates' AND items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY series_code ORDER BY batch DESC, seq DESC) = 1
), numbered AS (
    SELECT series_code, released, row_number() OVER (PARTITION BY series_code ORDER BY released) - 1 AS place
    FROM release_dates JOIN newest USING (seq)
)
SELECT series_code, (place // 2000)::INT AS vintage_window, min(released) AS first_date,
       max(released) AS last_date, count(*) AS vintages
FROM numbered GROUP BY ALL
