-- Entry cohorts of each institution through the census years.
WITH r AS (
    SELECT CAST(regexp_extract(source_file, '((?:19|20)\d{2})', 1) AS INTEGER) AS ano, CO_IES, TP_SITUACAO AS situation,
           CASE WHEN source_file LIKE '%2017%' THEN CO_ALUNO ELSE ID_ALUNO END AS id,
           CASE WHEN regexp_full_match(NU_ANO_INGRESSO, '[0-9]{4}') THEN CAST(NU_ANO_INGRESSO AS INTEGER) END AS entry
    FROM student_records
),
cohorts AS (SELECT CO_IES, id, min(entry) AS ingresso FROM r WHERE id IS NOT NULL GROUP BY ALL),
years AS (SELECT DISTINCT ano AS year FROM r),
-- every student in every year since their first row there
standing AS (
    SELECT r.CO_IES, r.id, year, bool_or(situation = '6') AS graduated, bool_or(r.ano = year AND situation IN ('2', '3')) AS enrolled
    FROM r JOIN years ON r.ano <= year WHERE id IS NOT NULL GROUP BY ALL
)
SELECT CO_IES, ingresso, year AS ano, count(*) AS ingressantes,
       count(*) FILTER (WHERE coalesce(graduated, false)) AS formados,
       count(*) FILTER (WHERE NOT coalesce(graduated, false) AND coalesce(enrolled, false)) AS matriculados,
       count(*) FILTER (WHERE NOT coalesce(graduated, false) AND NOT coalesce(enrolled, false)) AS sairam,
       sairam / ingressantes AS desistencia
FROM standing JOIN cohorts USING (CO_IES, id) GROUP BY ALL
