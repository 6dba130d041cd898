-- Responses with their array, which is null unless the body is readable.
SELECT * EXCLUDE (body, path),
       CASE WHEN json_type(document, path) = 'ARRAY' THEN json_extract(document, path)::JSON[] END AS items
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document,
             if(kind = 'vintage_dates', '$.vintage_dates', '$.observations') AS path
      FROM series_pages)
