SELECT * FROM stored_quarterly
