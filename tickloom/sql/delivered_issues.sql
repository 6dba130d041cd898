-- Bond issues with NaN as null.
SELECT * REPLACE (CASE WHEN NOT isnan(coupon) THEN coupon END AS coupon,
                  CASE WHEN NOT isnan(principal_amt) THEN principal_amt END AS principal_amt)
FROM bond_issues
