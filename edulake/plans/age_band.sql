-- Distinct higher-education ages and their band (the published labels).
WITH ages AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(NU_IDADE, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS idade FROM student_records
    UNION SELECT TRY_CAST(NULLIF(regexp_extract(NU_IDADE, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) FROM faculty_records
)
SELECT idade,
       CASE WHEN idade IS NULL THEN NULL WHEN idade < 15 THEN 'menos de 15' WHEN idade < 20 THEN '15 a 19'
            WHEN idade < 30 THEN '20 a 29' WHEN idade < 40 THEN '30 a 49' WHEN idade < 50 THEN '40 a 59'
            WHEN idade < 60 THEN '50 a 69' ELSE '60+' END AS band
FROM ages
