SELECT *, year(caldt)::INT AS year FROM current_treasuries WHERE year(caldt) >= 1961
