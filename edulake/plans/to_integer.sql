-- Distinct teacher age texts and their lenient integer: fraction dropped, junk null.
SELECT raw, TRY_CAST(NULLIF(regexp_extract(raw, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS value
FROM (SELECT DISTINCT NU_IDADE AS raw FROM teacher_census)
