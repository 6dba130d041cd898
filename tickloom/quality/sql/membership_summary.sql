SELECT count(*) AS spells, count(*) - count(ending) AS current_members FROM current_spells
