-- Distinct students and staff per institution and year, from both higher-education censuses.
WITH students AS (
    SELECT TRY_CAST(regexp_extract(source_file, '((?:19|20)\d{2})', 1) AS INTEGER) AS ano, CO_IES, TP_SITUACAO, TP_MODALIDADE_ENSINO,
           CASE WHEN source_file LIKE '%2017%' THEN CO_ALUNO ELSE ID_ALUNO END AS id
    FROM student_records
),
staff AS (
    SELECT TRY_CAST(regexp_extract(source_file, '((?:19|20)\d{2})', 1) AS INTEGER) AS ano, CO_IES, TP_SITUACAO, TP_ESCOLARIDADE,
           CASE WHEN source_file LIKE '%2017%' THEN CO_DOCENTE ELSE ID_DOCENTE END AS id
    FROM faculty_records
),
keys AS (SELECT ano, CO_IES FROM students UNION SELECT ano, CO_IES FROM staff),
s AS (SELECT ano, CO_IES, count(DISTINCT id) FILTER (WHERE TP_SITUACAO = '2') AS alunos,
             count(DISTINCT id) FILTER (WHERE TP_SITUACAO = '2' AND TP_MODALIDADE_ENSINO = '2') AS alunos_ead FROM students GROUP BY ALL),
t AS (SELECT ano, CO_IES, count(DISTINCT id) FILTER (WHERE TP_SITUACAO = '1') AS docentes,
             count(DISTINCT id) FILTER (WHERE TP_SITUACAO = '1' AND TP_ESCOLARIDADE = '5') AS doutores FROM staff GROUP BY ALL)
SELECT ano, CO_IES, coalesce(alunos, 0) AS alunos, coalesce(alunos_ead, 0) AS alunos_ead, coalesce(docentes, 0) AS docentes, coalesce(doutores, 0) AS doutores,
       coalesce(alunos, 0) / nullif(docentes, 0) AS alunos_por_docente
FROM keys LEFT JOIN s USING (ano, CO_IES) LEFT JOIN t USING (ano, CO_IES)
