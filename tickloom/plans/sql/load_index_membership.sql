SELECT * FROM current_spells
