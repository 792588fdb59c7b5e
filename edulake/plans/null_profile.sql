-- Nulls per teacher column, one row.
SELECT
    count(*) FILTER (WHERE source_file IS NULL) AS source_file,
    count(*) FILTER (WHERE NU_ANO_CENSO IS NULL) AS NU_ANO_CENSO,
    count(*) FILTER (WHERE ID_DOCENTE IS NULL) AS ID_DOCENTE,
    count(*) FILTER (WHERE NU_IDADE_REFERENCIA IS NULL) AS NU_IDADE_REFERENCIA,
    count(*) FILTER (WHERE NU_IDADE IS NULL) AS NU_IDADE,
    count(*) FILTER (WHERE TP_SEXO IS NULL) AS TP_SEXO,
    count(*) FILTER (WHERE TP_COR_RACA IS NULL) AS TP_COR_RACA,
    count(*) FILTER (WHERE TP_NACIONALIDADE IS NULL) AS TP_NACIONALIDADE,
    count(*) FILTER (WHERE TP_ZONA_RESIDENCIAL IS NULL) AS TP_ZONA_RESIDENCIAL,
    count(*) FILTER (WHERE TP_ESCOLARIDADE IS NULL) AS TP_ESCOLARIDADE,
    count(*) FILTER (WHERE TP_SITUACAO_CURSO_1 IS NULL) AS TP_SITUACAO_CURSO_1,
    count(*) FILTER (WHERE CO_AREA_CURSO_1 IS NULL) AS CO_AREA_CURSO_1,
    count(*) FILTER (WHERE CO_CURSO_1 IS NULL) AS CO_CURSO_1,
    count(*) FILTER (WHERE IN_LICENCIATURA_1 IS NULL) AS IN_LICENCIATURA_1,
    count(*) FILTER (WHERE TP_SITUACAO_CURSO_2 IS NULL) AS TP_SITUACAO_CURSO_2,
    count(*) FILTER (WHERE CO_AREA_CURSO_2 IS NULL) AS CO_AREA_CURSO_2,
    count(*) FILTER (WHERE CO_CURSO_2 IS NULL) AS CO_CURSO_2,
    count(*) FILTER (WHERE IN_LICENCIATURA_2 IS NULL) AS IN_LICENCIATURA_2,
    count(*) FILTER (WHERE TP_SITUACAO_CURSO_3 IS NULL) AS TP_SITUACAO_CURSO_3,
    count(*) FILTER (WHERE CO_AREA_CURSO_3 IS NULL) AS CO_AREA_CURSO_3,
    count(*) FILTER (WHERE CO_CURSO_3 IS NULL) AS CO_CURSO_3,
    count(*) FILTER (WHERE IN_LICENCIATURA_3 IS NULL) AS IN_LICENCIATURA_3,
    count(*) FILTER (WHERE IN_ESPECIALIZACAO IS NULL) AS IN_ESPECIALIZACAO,
    count(*) FILTER (WHERE IN_MESTRADO IS NULL) AS IN_MESTRADO,
    count(*) FILTER (WHERE IN_DOUTORADO IS NULL) AS IN_DOUTORADO,
    count(*) FILTER (WHERE IN_POS_NENHUM IS NULL) AS IN_POS_NENHUM,
    count(*) FILTER (WHERE TP_TIPO_DOCENTE IS NULL) AS TP_TIPO_DOCENTE,
    count(*) FILTER (WHERE ID_TURMA IS NULL) AS ID_TURMA,
    count(*) FILTER (WHERE CO_ENTIDADE IS NULL) AS CO_ENTIDADE,
    count(*) FILTER (WHERE CO_UF IS NULL) AS CO_UF,
    count(*) FILTER (WHERE CO_MUNICIPIO IS NULL) AS CO_MUNICIPIO
FROM teacher_census
