WITH faults AS (
    SELECT seq FROM bad_codes
    WHERE part = 'A' AND column_name = 'fyear' OR part = 'Q' AND column_name IN ('fyearq', 'fqtr')
), history AS (
    SELECT * FROM delivered_statements WHERE batch < 1
    QUALIFY NOT bool_or(seq IN (SELECT seq FROM faults)) OVER (PARTITION BY freq, batch)
), active AS (
    SELECT gvkey FROM history WHERE freq = 'A' AND datadate >= DATE '2021-01-01' AND gvkey IS NOT NULL
), updates AS (
    SELECT * FROM delivered_statements WHERE batch >= 1 AND gvkey IN (SELECT gvkey FROM active)
    QUALIFY NOT bool_or(seq IN (SELECT seq FROM faults)) OVER (PARTITION BY freq, batch)
), stored AS (
    SELECT *, if(freq = 'A', 1, NULL) AS annual
    FROM (SELECT * FROM history UNION ALL SELECT * FROM updates) WHERE freq IN ('A', 'Q')
    QUALIFY row_number() OVER (PARTITION BY freq, gvkey, datadate, indfmt ORDER BY batch DESC, seq DESC) = 1
)
SELECT freq, gvkey, datadate, indfmt, coalesce(gvkey IN (SELECT gvkey FROM active), false) AS chosen,
       if(freq = 'A', sale, saleq) AS revenue, if(freq = 'A', ni, niq) AS net_income,
       if(freq = 'A', csho, cshoq) AS shares, shares * if(freq = 'A', prcc_f, prccq) AS market_cap,
       annual * market_cap / nullif(ni, 0) AS pe, annual * market_cap / nullif(ceq, 0) AS pb,
       annual * ni / nullif(ceq, 0) AS roe, annual * (sale - cogs) / nullif(sale, 0) AS gross_margin,
       annual * ni / nullif(sale, 0) AS net_margin
FROM stored
