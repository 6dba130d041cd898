WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM delivered_quotes)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
), layout AS (
    SELECT column_name, (row_number() OVER ())::INT AS position,
           replace(replace(lower(column_type), 'integer', 'int'), 'varchar', 'string') AS data_type
    FROM (DESCRIBE option_quotes)
)
SELECT column_name, position, data_type, (SELECT count(*) FROM option_quotes) AS row_count,
       count(value) AS non_null,
       count(DISTINCT if(data_type = 'double' AND value = '-0.0', '0.0', value)) AS distinct_values
FROM layout LEFT JOIN cells USING (column_name) GROUP BY column_name, position, data_type
