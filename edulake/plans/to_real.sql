-- Distinct survey value texts and their lenient double.
WITH {all_records}
SELECT raw, TRY_CAST(NULLIF(regexp_extract(raw, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') AS DOUBLE) AS value
FROM (SELECT DISTINCT r->>'V' AS raw FROM all_records)
