-- Teachers of each school and year by where they are in the following census.
WITH census AS (SELECT DISTINCT TRY_CAST(regexp_extract(source_file, '((?:19|20)\d{2})', 1) AS INTEGER) AS ano, CO_ENTIDADE, ID_DOCENTE FROM teacher_census),
next_year AS (
    SELECT c.*, EXISTS (SELECT 1 FROM census n WHERE n.ano = c.ano + 1 AND n.ID_DOCENTE = c.ID_DOCENTE AND n.CO_ENTIDADE = c.CO_ENTIDADE) AS same_school,
           EXISTS (SELECT 1 FROM census n WHERE n.ano = c.ano + 1 AND n.ID_DOCENTE = c.ID_DOCENTE) AS any_school
    FROM census c WHERE c.ano + 1 IN (SELECT ano FROM census)
)
SELECT CO_ENTIDADE, ano, count(*) AS docentes, count(*) FILTER (WHERE same_school) AS ficaram, count(*) FILTER (WHERE any_school AND NOT same_school) AS mudaram,
       count(*) FILTER (WHERE NOT any_school) AS sairam, count(*) FILTER (WHERE same_school) / count(*) AS permanencia
FROM next_year GROUP BY ALL
