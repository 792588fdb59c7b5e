-- Teachers by the number of distinct classes they teach, per census year.
WITH per_teacher AS (
    SELECT NU_ANO_CENSO, ID_DOCENTE, count(DISTINCT ID_TURMA) AS turmas
    FROM teacher_census GROUP BY NU_ANO_CENSO, ID_DOCENTE
)
SELECT NU_ANO_CENSO AS ano, turmas, count(*) AS docentes FROM per_teacher GROUP BY ALL
