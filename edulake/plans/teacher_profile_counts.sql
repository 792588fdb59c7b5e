-- Teacher rows and teachers by census year, region, sex, colour or race and schooling.
SELECT TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) AS ano, NULLIF(regexp_extract(source_file, 'DOCENTES_([A-Za-z]+)\.CSV', 1), '') AS regiao, coalesce(CASE TP_SEXO WHEN '1' THEN 'Masculino' WHEN '2' THEN 'Feminino' END, TP_SEXO) AS Sexo, coalesce(CASE TP_COR_RACA WHEN '0' THEN 'Não Declarada' WHEN '1' THEN 'Branca' WHEN '2' THEN 'Preta' WHEN '3' THEN 'Parda' WHEN '4' THEN 'Amarela' WHEN '5' THEN 'Indígena' END, TP_COR_RACA) AS Cor_Raca,
       coalesce(CASE TP_ESCOLARIDADE WHEN '1' THEN 'Ensino Fundamental Incompleto' WHEN '2' THEN 'Ensino Fundamental Completo' WHEN '3' THEN 'Ensino Médio Completo' WHEN '4' THEN 'Ensino Superior Completo' END, TP_ESCOLARIDADE) AS Escolaridade, count(*) AS linhas, count(DISTINCT ID_DOCENTE) AS docentes
FROM teacher_census GROUP BY ALL
