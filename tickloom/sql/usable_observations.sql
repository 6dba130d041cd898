-- Readable observations that aren't marked as having no value.
SELECT * FROM checked_observations WHERE reason IS NULL AND value_text IS DISTINCT FROM '.'
