-- The annual statements that a load stores.
SELECT gvkey, datadate, fyear::SMALLINT AS fyear, indfmt, sale, cogs, xsga, ebitda, ebit, nopi, pi, ni, "at",
       lt, ceq, dltt, dlc, che, rect, invt, oancf, ivncf, fincf, capx, csho, prcc_f
FROM delivered_statements
WHERE freq = 'A' AND batch NOT IN (SELECT batch FROM bad_codes WHERE part = 'A' AND column_name = 'fyear')
QUALIFY row_number() OVER (PARTITION BY gvkey, datadate, indfmt ORDER BY batch DESC, seq DESC) = 1
