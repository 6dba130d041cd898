WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT *, list(line) OVER (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS three
    FROM lines
), repeats AS (
    SELECT *, len(three) = 3 AND regexp_matches(array_to_string(three, ''), '[^\x20\x09-\x0D]')
              AND row_number() OVER (PARTITION BY three ORDER BY doc_id, number) > 1 AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY number ROWS 2 PRECEDING) AS gone FROM repeats
), runs AS (
    SELECT doc_id, {'start': min(number)::INT, 'end': max(number)::INT + 1} AS run
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS island FROM marked WHERE gone)
    GROUP BY doc_id, island
)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT gone), ''), NULL) AS text,
    count(line) AS n_lines,
    count(*) FILTER (gone) AS n_removed_lines,
    coalesce((SELECT list(run ORDER BY run.start) FROM runs WHERE runs.doc_id = documents.doc_id), []) AS removed
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
