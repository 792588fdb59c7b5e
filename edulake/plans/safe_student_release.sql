-- Student rows without ids; traits shared by fewer than five students of an institution and year are suppressed.
WITH r AS (
    SELECT CAST(regexp_extract(source_file, '((?:19|20)\d{2})', 1) AS INTEGER) AS ano, CO_IES, CASE WHEN source_file LIKE '%2017%' THEN CO_ALUNO ELSE ID_ALUNO END AS id,
           coalesce(CASE coalesce(TP_SEXO, 'x') WHEN 'x' THEN 'Não consta' WHEN '1' THEN 'Feminino' WHEN '2' THEN 'Masculino' END, coalesce(TP_SEXO, 'x')) AS Sexo,
           coalesce(CASE coalesce(TP_COR_RACA, 'x') WHEN 'x' THEN 'Não consta' WHEN '0' THEN 'Não quis declarar' WHEN '1' THEN 'Branca' WHEN '2' THEN 'Preta' WHEN '3' THEN 'Parda' WHEN '4' THEN 'Amarela' WHEN '5' THEN 'Indígena' WHEN '9' THEN 'Não resposta' END, coalesce(TP_COR_RACA, 'x')) AS Cor_Raca,
           coalesce(CASE coalesce(TP_NACIONALIDADE, 'x') WHEN 'x' THEN 'Não consta' WHEN '1' THEN 'Brasileira' WHEN '2' THEN 'Brasileira - nascido no exterior ou naturalizado' WHEN '3' THEN 'Estrangeira' END, coalesce(TP_NACIONALIDADE, 'x')) AS Nacionalidade,
           CASE WHEN TRY_CAST(NULLIF(regexp_extract(coalesce(NU_IDADE, 'x'), '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) IS NULL THEN NULL WHEN TRY_CAST(NULLIF(regexp_extract(coalesce(NU_IDADE, 'x'), '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) < 15 THEN 'menos de 15' WHEN TRY_CAST(NULLIF(regexp_extract(coalesce(NU_IDADE, 'x'), '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) < 20 THEN '15 a 19' WHEN TRY_CAST(NULLIF(regexp_extract(coalesce(NU_IDADE, 'x'), '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) < 30 THEN '20 a 29' WHEN TRY_CAST(NULLIF(regexp_extract(coalesce(NU_IDADE, 'x'), '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) < 40 THEN '30 a 49' WHEN TRY_CAST(NULLIF(regexp_extract(coalesce(NU_IDADE, 'x'), '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) < 50 THEN '40 a 59' WHEN TRY_CAST(NULLIF(regexp_extract(coalesce(NU_IDADE, 'x'), '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) < 60 THEN '50 a 69' ELSE '60+' END AS Grupo_de_Idade,
           coalesce(CASE coalesce((CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN TP_DEFICIENCIA ELSE IN_DEFICIENCIA END), 'x') WHEN 'x' THEN 'Não consta' WHEN '0' THEN 'Não' WHEN '1' THEN 'Sim' WHEN '9' THEN 'Não resposta' END, coalesce((CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN TP_DEFICIENCIA ELSE IN_DEFICIENCIA END), 'x')) AS Tem_Deficiencia,
           coalesce(CASE coalesce(TP_SITUACAO, 'x') WHEN 'x' THEN 'Não consta' WHEN '2' THEN 'Cursando' WHEN '3' THEN 'Matrícula trancada' WHEN '4' THEN 'Desvinculado do curso' WHEN '5' THEN 'Transferido' WHEN '6' THEN 'Formado' WHEN '7' THEN 'Falecido' END, coalesce(TP_SITUACAO, 'x')) AS Situacao
    FROM student_records
),
sizes AS (
    SELECT ano, CO_IES, Sexo, Cor_Raca, Nacionalidade, Grupo_de_Idade, Tem_Deficiencia, count(DISTINCT id) < 5 AS rare FROM r GROUP BY ALL
),
marked AS (
    SELECT r.*, rare FROM r JOIN sizes s ON r.ano = s.ano AND r.CO_IES = s.CO_IES AND r.Sexo = s.Sexo AND r.Cor_Raca = s.Cor_Raca
        AND r.Nacionalidade = s.Nacionalidade AND r.Grupo_de_Idade IS NOT DISTINCT FROM s.Grupo_de_Idade AND r.Tem_Deficiencia = s.Tem_Deficiencia
),
institutions AS (SELECT ano, CO_IES, count(DISTINCT id) FILTER (WHERE rare) < 5 AS few FROM marked GROUP BY ALL)
SELECT ano, CASE WHEN NOT (rare AND few) THEN CO_IES END AS CO_IES,
       CASE WHEN rare THEN 'Suprimido' ELSE Sexo END AS Sexo,
       CASE WHEN rare THEN 'Suprimido' ELSE Cor_Raca END AS Cor_Raca,
       CASE WHEN rare THEN 'Suprimido' ELSE Nacionalidade END AS Nacionalidade,
       CASE WHEN rare THEN 'Suprimido' ELSE Grupo_de_Idade END AS Grupo_de_Idade,
       CASE WHEN rare THEN 'Suprimido' ELSE Tem_Deficiencia END AS Tem_Deficiencia, Situacao
FROM marked JOIN institutions USING (ano, CO_IES)
