SELECT *, coalesce(unreadable = 0 AND pages = offsets AND received = expected, false) AS complete
FROM (SELECT batch, series_code, kind, vintage_window, count(*) AS pages,
             count(DISTINCT page_offset) AS offsets, count(*) - count(items) AS unreadable,
             max(try_cast(document ->> 'count' AS BIGINT)) FILTER (items IS NOT NULL) AS expected,
             coalesce(sum(len(items)), 0)::BIGINT AS received
      FROM json_pages WHERE kind IN ('latest', 'vintages') GROUP BY ALL)
