SELECT source, seq, column_name, batch, value, reason FROM bad_codes
