-- The last index spell of each key.
SELECT permno, start, ending FROM index_spells
QUALIFY row_number() OVER (PARTITION BY permno, start ORDER BY batch DESC, seq DESC) = 1
