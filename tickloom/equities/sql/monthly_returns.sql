SELECT * FROM security_months
