-- Share of faculty posts by highest degree within each census year and category.
WITH counts AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) AS ano,
           CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN coalesce(CASE coalesce(TP_CATEGORIA_ADMINISTRATIVA, 'x') WHEN 'x' THEN 'Não consta' WHEN '1' THEN 'Pública Federal' WHEN '2' THEN 'Pública Estadual' WHEN '3' THEN 'Pública Municipal' WHEN '4' THEN 'Privada com fins lucrativos' WHEN '5' THEN 'Privada sem fins lucrativos' WHEN '6' THEN 'Privada confessional' WHEN '7' THEN 'Especial' END, coalesce(TP_CATEGORIA_ADMINISTRATIVA, 'x')) ELSE coalesce(CASE coalesce(TP_CATEGORIA_ADMINISTRATIVA, 'x') WHEN 'x' THEN 'Não consta' WHEN '1' THEN 'Pública Federal' WHEN '2' THEN 'Pública Estadual' WHEN '3' THEN 'Pública Municipal' WHEN '4' THEN 'Privada com fins lucrativos' WHEN '5' THEN 'Privada sem fins lucrativos' WHEN '6' THEN 'Privada - Particular em sentido estrito' WHEN '7' THEN 'Especial' WHEN '8' THEN 'Privada comunitária' WHEN '9' THEN 'Privada confessional' END, coalesce(TP_CATEGORIA_ADMINISTRATIVA, 'x')) END AS Categoria_Administrativa,
           coalesce(CASE coalesce(TP_ESCOLARIDADE, 'x') WHEN 'x' THEN 'Não consta' WHEN '1' THEN 'Sem Graduação' WHEN '2' THEN 'Graduação' WHEN '3' THEN 'Especialização' WHEN '4' THEN 'Mestrado' WHEN '5' THEN 'Doutorado' END, coalesce(TP_ESCOLARIDADE, 'x')) AS Escolaridade,
           count(*) AS postos, count(DISTINCT CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN CO_DOCENTE ELSE ID_DOCENTE END) AS pessoas
    FROM faculty_records GROUP BY ALL
)
SELECT *, postos / sum(postos) OVER (PARTITION BY ano, Categoria_Administrativa) AS share FROM counts
