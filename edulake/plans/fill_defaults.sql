-- Teacher rows with nulls in 17 columns replaced by the column's default code.
SELECT
    source_file,
    NU_ANO_CENSO,
    ID_DOCENTE,
    NU_IDADE_REFERENCIA,
    NU_IDADE,
    TP_SEXO,
    TP_COR_RACA,
    TP_NACIONALIDADE,
    coalesce(TP_ZONA_RESIDENCIAL, '3') AS TP_ZONA_RESIDENCIAL,
    TP_ESCOLARIDADE,
    coalesce(TP_SITUACAO_CURSO_1, '0') AS TP_SITUACAO_CURSO_1,
    coalesce(CO_AREA_CURSO_1, '0') AS CO_AREA_CURSO_1,
    coalesce(CO_CURSO_1, '000000') AS CO_CURSO_1,
    coalesce(IN_LICENCIATURA_1, '2') AS IN_LICENCIATURA_1,
    coalesce(TP_SITUACAO_CURSO_2, '0') AS TP_SITUACAO_CURSO_2,
    coalesce(CO_AREA_CURSO_2, '0') AS CO_AREA_CURSO_2,
    coalesce(CO_CURSO_2, '000000') AS CO_CURSO_2,
    coalesce(IN_LICENCIATURA_2, '2') AS IN_LICENCIATURA_2,
    coalesce(TP_SITUACAO_CURSO_3, '0') AS TP_SITUACAO_CURSO_3,
    coalesce(CO_AREA_CURSO_3, '0') AS CO_AREA_CURSO_3,
    coalesce(CO_CURSO_3, '000000') AS CO_CURSO_3,
    coalesce(IN_LICENCIATURA_3, '2') AS IN_LICENCIATURA_3,
    coalesce(IN_ESPECIALIZACAO, '3') AS IN_ESPECIALIZACAO,
    coalesce(IN_MESTRADO, '3') AS IN_MESTRADO,
    coalesce(IN_DOUTORADO, '3') AS IN_DOUTORADO,
    coalesce(IN_POS_NENHUM, '3') AS IN_POS_NENHUM,
    TP_TIPO_DOCENTE,
    ID_TURMA,
    CO_ENTIDADE,
    CO_UF,
    CO_MUNICIPIO
FROM teacher_census
