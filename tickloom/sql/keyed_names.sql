-- Current name records without a null in the key.
SELECT * FROM delivered_names WHERE permno IS NOT NULL AND namedt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY permno, namedt ORDER BY batch DESC, seq DESC) = 1
