-- Enrollments per census year, sex (decoded) and age band (published labels).
WITH keyed AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) AS ano,
           coalesce(CASE coalesce(TP_SEXO, 'x') WHEN 'x' THEN 'Não consta' WHEN '1' THEN 'Feminino' WHEN '2' THEN 'Masculino' END,
                    coalesce(TP_SEXO, 'x')) AS Sexo,
           TRY_CAST(NULLIF(regexp_extract(NU_IDADE, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS idade
    FROM student_records
)
SELECT ano, Sexo,
       CASE WHEN idade IS NULL THEN NULL WHEN idade < 15 THEN 'menos de 15' WHEN idade < 20 THEN '15 a 19'
            WHEN idade < 30 THEN '20 a 29' WHEN idade < 40 THEN '30 a 49' WHEN idade < 50 THEN '40 a 59'
            WHEN idade < 60 THEN '50 a 69' ELSE '60+' END AS Grupo_de_Idade,
       count(*) AS matriculas
FROM keyed
GROUP BY ALL
