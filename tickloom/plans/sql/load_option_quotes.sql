SELECT *, year(date)::INT AS year FROM current_quotes WHERE year(date) >= 1996
