-- Administrative category decoded by the codebook of the row's release.
SELECT source_file, CO_IES, CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN coalesce(CASE TP_CATEGORIA_ADMINISTRATIVA WHEN 'x' THEN 'Não consta' WHEN '1' THEN 'Pública Federal' WHEN '2' THEN 'Pública Estadual' WHEN '3' THEN 'Pública Municipal' WHEN '4' THEN 'Privada com fins lucrativos' WHEN '5' THEN 'Privada sem fins lucrativos' WHEN '6' THEN 'Privada confessional' WHEN '7' THEN 'Especial' END, TP_CATEGORIA_ADMINISTRATIVA) ELSE coalesce(CASE TP_CATEGORIA_ADMINISTRATIVA WHEN 'x' THEN 'Não consta' WHEN '1' THEN 'Pública Federal' WHEN '2' THEN 'Pública Estadual' WHEN '3' THEN 'Pública Municipal' WHEN '4' THEN 'Privada com fins lucrativos' WHEN '5' THEN 'Privada sem fins lucrativos' WHEN '6' THEN 'Privada - Particular em sentido estrito' WHEN '7' THEN 'Especial' WHEN '8' THEN 'Privada comunitária' WHEN '9' THEN 'Privada confessional' END, TP_CATEGORIA_ADMINISTRATIVA) END AS Categoria_Administrativa
FROM student_records
