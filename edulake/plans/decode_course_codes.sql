-- Course code columns of teacher rows as course names; unknown codes and nulls stay.
SELECT t.ID_DOCENTE, t.ID_TURMA, coalesce(c1.label, t.CO_CURSO_1) AS Curso_1, coalesce(c2.label, t.CO_CURSO_2) AS Curso_2, coalesce(c3.label, t.CO_CURSO_3) AS Curso_3
FROM teacher_census t
LEFT JOIN course_codes c1 ON c1.code = t.CO_CURSO_1
LEFT JOIN course_codes c2 ON c2.code = t.CO_CURSO_2
LEFT JOIN course_codes c3 ON c3.code = t.CO_CURSO_3
