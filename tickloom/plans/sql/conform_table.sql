SELECT gvkey, datadate, fyearq::SMALLINT AS fyearq, fqtr::SMALLINT AS fqtr, indfmt, saleq, cogsq, xsgaq, niq,
       atq, ltq, ceqq, oancfq, capxq, cshoq, prccq
FROM delivered_statements
WHERE freq = 'Q' AND seq NOT IN (SELECT seq FROM bad_codes WHERE column_name IN ('fyearq', 'fqtr'))
QUALIFY row_number() OVER (PARTITION BY gvkey, datadate, indfmt ORDER BY batch DESC, seq DESC) = 1
