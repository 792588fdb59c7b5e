-- The 25 used teacher columns under readable names, values untouched.
SELECT
    NU_ANO_CENSO AS Ano,
    NU_IDADE_REFERENCIA AS Idade_Referencia,
    NU_IDADE AS Idade,
    TP_SEXO AS Sexo,
    TP_COR_RACA AS Cor_Raca,
    TP_NACIONALIDADE AS Nacionalidade,
    TP_ZONA_RESIDENCIAL AS Zona_Residencial,
    TP_ESCOLARIDADE AS Escolaridade,
    TP_SITUACAO_CURSO_1 AS Situacao_Curso_1,
    CO_AREA_CURSO_1 AS Area_Curso_1,
    CO_CURSO_1 AS Curso_1,
    IN_LICENCIATURA_1 AS Licenciatura_Curso_1,
    TP_SITUACAO_CURSO_2 AS Situacao_Curso_2,
    CO_AREA_CURSO_2 AS Area_Curso_2,
    CO_CURSO_2 AS Curso_2,
    IN_LICENCIATURA_2 AS Licenciatura_Curso_2,
    TP_SITUACAO_CURSO_3 AS Situacao_Curso_3,
    CO_AREA_CURSO_3 AS Area_Curso_3,
    CO_CURSO_3 AS Curso_3,
    IN_LICENCIATURA_3 AS Licenciatura_Curso_3,
    IN_ESPECIALIZACAO AS Especializacao,
    IN_MESTRADO AS Mestrado,
    IN_DOUTORADO AS Doutorado,
    IN_POS_NENHUM AS Pos_Graduacao,
    TP_TIPO_DOCENTE AS Funcao
FROM teacher_census
