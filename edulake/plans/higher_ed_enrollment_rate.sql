-- Students of higher education per 100 people aged 18 to 24, per year and sex.
WITH {accepted_records},
people AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(r->>'D3N', '^\s*(\d{4})\s*$', 1), '') AS INTEGER) AS ano, r->>'D4N' AS Sexo, r->>'D5N' AS band,
           CAST(TRY_CAST(NULLIF(regexp_extract(r->>'V', '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS BIGINT) * 1000 AS people
    FROM records WHERE r->>'D1C' = '1'
),
population AS (
    SELECT ano, Sexo, max(people) FILTER (WHERE band = '18 a 19 anos') + max(people) FILTER (WHERE band = '20 a 24 anos') AS populacao
    FROM people GROUP BY ALL
),
students AS (
    SELECT CAST(regexp_extract(source_file, '((?:19|20)\d{2})', 1) AS INTEGER) AS ano, TP_SEXO, TP_SITUACAO = '2' AS studying, CASE WHEN source_file LIKE '%2017%' THEN CO_ALUNO ELSE ID_ALUNO END AS id,
           TRY_CAST(NULLIF(regexp_extract(NU_IDADE, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) BETWEEN 18 AND 24 AS of_age
    FROM student_records
),
sexes(Sexo, code) AS (VALUES ('Total', NULL), ('Homens', '2'), ('Mulheres', '1')),
counts AS (
    SELECT ano, Sexo, count(DISTINCT id) FILTER (WHERE studying AND (code IS NULL OR TP_SEXO = code)) AS alunos,
           count(DISTINCT id) FILTER (WHERE studying AND of_age AND (code IS NULL OR TP_SEXO = code)) AS alunos_18_24
    FROM students, sexes GROUP BY ALL
)
SELECT ano, Sexo, alunos, alunos_18_24, populacao, 100 * alunos / nullif(populacao, 0) AS taxa_bruta, 100 * alunos_18_24 / nullif(populacao, 0) AS taxa_liquida
FROM counts LEFT JOIN population USING (ano, Sexo)
