-- Course codes in teacher rows that the course codebook lacks, with the likely intended code.
WITH vals AS (
    SELECT 'CO_CURSO_1' AS column_name, CO_CURSO_1 AS code, ID_DOCENTE FROM teacher_census
    UNION ALL
    SELECT 'CO_CURSO_2' AS column_name, CO_CURSO_2 AS code, ID_DOCENTE FROM teacher_census
    UNION ALL
    SELECT 'CO_CURSO_3' AS column_name, CO_CURSO_3 AS code, ID_DOCENTE FROM teacher_census
),
unknown AS (SELECT * FROM vals WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM course_codes))
SELECT u.column_name, u.code, count(*) AS rows, count(DISTINCT u.ID_DOCENTE) AS teachers, max(c.code) AS near_code
FROM unknown u LEFT JOIN course_codes c ON c.code = upper(regexp_replace(u.code, '^\s+|\s+$', '', 'g'))
GROUP BY u.column_name, u.code
