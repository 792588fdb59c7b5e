-- Teacher rows and teachers per declared course (decoded), census year and region.
WITH slots AS (
    SELECT source_file, ID_DOCENTE, CO_CURSO_1 AS code FROM teacher_census
    UNION ALL SELECT source_file, ID_DOCENTE, CO_CURSO_2 FROM teacher_census
    UNION ALL SELECT source_file, ID_DOCENTE, CO_CURSO_3 FROM teacher_census
)
SELECT TRY_CAST(NULLIF(regexp_extract(s.source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) AS ano,
       NULLIF(regexp_extract(s.source_file, 'DOCENTES_([A-Za-z]+)\.CSV', 1), '') AS regiao,
       coalesce(c.label, s.code) AS Curso,
       count(*) AS linhas,
       count(DISTINCT s.ID_DOCENTE) AS docentes
FROM slots s LEFT JOIN course_codes c ON c.code = s.code
WHERE s.code IS NOT NULL
GROUP BY ALL
