-- Teacher rows, teachers and schools per municipality and census year.
SELECT CO_MUNICIPIO, NU_ANO_CENSO, count(*) AS rows, count(DISTINCT ID_DOCENTE) AS teachers, count(DISTINCT CO_ENTIDADE) AS schools
FROM teacher_census GROUP BY CO_MUNICIPIO, NU_ANO_CENSO
