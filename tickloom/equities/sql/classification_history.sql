WITH changes AS (
    SELECT * FROM keyed_names
    QUALIFY [exchcd, shrcd, siccd]
        IS DISTINCT FROM lag([exchcd, shrcd, siccd]) OVER (PARTITION BY permno ORDER BY namedt)
)
SELECT permno, namedt AS valid_from, lead(namedt) OVER (PARTITION BY permno ORDER BY namedt) - 1 AS valid_to,
       exchcd, shrcd, siccd
FROM changes
