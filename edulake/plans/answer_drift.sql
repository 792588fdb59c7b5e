-- Coded answers of each year against the year before: distance of shares, new and vanished codes.
WITH t AS (SELECT CAST(regexp_extract(source_file, '((?:19|20)\d{2})', 1) AS INTEGER) AS ano, * FROM teacher_census),
s AS (
    SELECT CAST(regexp_extract(source_file, '((?:19|20)\d{2})', 1) AS INTEGER) AS ano, * EXCLUDE (IN_DEFICIENCIA),
           CASE WHEN source_file LIKE '%2017%' THEN TP_DEFICIENCIA ELSE IN_DEFICIENCIA END AS IN_DEFICIENCIA FROM student_records
),
f AS (
    SELECT CAST(regexp_extract(source_file, '((?:19|20)\d{2})', 1) AS INTEGER) AS ano, * EXCLUDE (IN_DEFICIENCIA),
           CASE WHEN source_file LIKE '%2017%' THEN TP_DEFICIENCIA ELSE IN_DEFICIENCIA END AS IN_DEFICIENCIA FROM faculty_records
),
answers AS (
    SELECT 'teachers' AS dataset, column_name, ano, code FROM t UNPIVOT INCLUDE NULLS (code FOR column_name IN (
        TP_SEXO, TP_COR_RACA, TP_NACIONALIDADE, TP_ZONA_RESIDENCIAL, TP_ESCOLARIDADE, TP_SITUACAO_CURSO_1, CO_AREA_CURSO_1, CO_CURSO_1,
        IN_LICENCIATURA_1, TP_SITUACAO_CURSO_2, CO_AREA_CURSO_2, CO_CURSO_2, IN_LICENCIATURA_2, TP_SITUACAO_CURSO_3, CO_AREA_CURSO_3,
        CO_CURSO_3, IN_LICENCIATURA_3, IN_ESPECIALIZACAO, IN_MESTRADO, IN_DOUTORADO, IN_POS_NENHUM, TP_TIPO_DOCENTE))
    UNION ALL
    SELECT 'students', column_name, ano, code FROM s UNPIVOT INCLUDE NULLS (code FOR column_name IN (
        TP_CATEGORIA_ADMINISTRATIVA, TP_ORGANIZACAO_ACADEMICA, TP_TURNO, TP_GRAU_ACADEMICO, TP_MODALIDADE_ENSINO, TP_NIVEL_ACADEMICO,
        TP_COR_RACA, TP_SEXO, TP_NACIONALIDADE, IN_DEFICIENCIA, TP_SITUACAO, IN_INGRESSO_VESTIBULAR, IN_INGRESSO_ENEM, IN_APOIO_SOCIAL))
    UNION ALL
    SELECT 'faculty', column_name, ano, code FROM f UNPIVOT INCLUDE NULLS (code FOR column_name IN (
        TP_CATEGORIA_ADMINISTRATIVA, TP_ORGANIZACAO_ACADEMICA, TP_SITUACAO, TP_ESCOLARIDADE, TP_REGIME_TRABALHO, TP_COR_RACA, TP_SEXO,
        TP_NACIONALIDADE, IN_DEFICIENCIA))
),
counts AS (SELECT dataset, column_name, ano, code, count(*) AS n FROM answers GROUP BY ALL),
shares AS (SELECT dataset, column_name, ano, code, n / sum(n) OVER (PARTITION BY dataset, column_name, ano) AS share FROM counts),
pairs AS (SELECT DISTINCT a.dataset, a.column_name, a.ano FROM shares a SEMI JOIN shares b ON a.dataset = b.dataset AND a.ano = b.ano + 1),
codes AS (
    SELECT DISTINCT p.dataset, p.column_name, p.ano, s.code
    FROM pairs p JOIN shares s ON s.dataset = p.dataset AND s.column_name = p.column_name AND s.ano IN (p.ano, p.ano - 1)
)
SELECT c.dataset, c.column_name, c.ano, sum(abs(coalesce(n.share, 0) - coalesce(o.share, 0))) / 2 AS distance,
       count(*) FILTER (WHERE c.code IS NOT NULL AND o.share IS NULL) AS new_codes,
       count(*) FILTER (WHERE c.code IS NOT NULL AND n.share IS NULL) AS gone_codes
FROM codes c
LEFT JOIN shares n ON n.dataset = c.dataset AND n.column_name = c.column_name AND n.ano = c.ano AND n.code IS NOT DISTINCT FROM c.code
LEFT JOIN shares o ON o.dataset = c.dataset AND o.column_name = c.column_name AND o.ano = c.ano - 1 AND o.code IS NOT DISTINCT FROM c.code
GROUP BY ALL
