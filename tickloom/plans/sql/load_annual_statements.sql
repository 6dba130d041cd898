SELECT * FROM stored_annual
