SELECT * FROM industry_days
