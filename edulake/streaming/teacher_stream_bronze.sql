-- Every census teacher row once, with region and file year from its source file.
SELECT *,
       NULLIF(regexp_extract(source_file, 'DOCENTES_([A-Za-z]+)\.CSV', 1), '') AS regiao,
       TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) AS ano_arquivo
FROM teacher_census
