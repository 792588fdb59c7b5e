-- Enrollments and students per census year, institution and decoded status.
SELECT TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) AS ano, CO_IES, coalesce(CASE coalesce(TP_SITUACAO, 'x') WHEN 'x' THEN 'Não consta' WHEN '2' THEN 'Cursando' WHEN '3' THEN 'Matrícula trancada' WHEN '4' THEN 'Desvinculado do curso' WHEN '5' THEN 'Transferido' WHEN '6' THEN 'Formado' WHEN '7' THEN 'Falecido' END, coalesce(TP_SITUACAO, 'x')) AS Situacao, count(*) AS matriculas,
       count(DISTINCT CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN CO_ALUNO ELSE ID_ALUNO END) AS alunos
FROM student_records GROUP BY ALL
