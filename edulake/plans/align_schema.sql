-- Enrollment rows conformed to the current layout: 2017 rows take their old-named columns.
SELECT
    source_file,
    NU_ANO_CENSO,
    CO_IES,
    TP_CATEGORIA_ADMINISTRATIVA,
    TP_ORGANIZACAO_ACADEMICA,
    CO_CURSO,
    TP_TURNO,
    TP_GRAU_ACADEMICO,
    TP_MODALIDADE_ENSINO,
    TP_NIVEL_ACADEMICO,
    CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN CO_OCDE ELSE CO_CINE_ROTULO END AS CO_CINE_ROTULO,
    CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN CO_ALUNO ELSE ID_ALUNO END AS ID_ALUNO,
    CO_ALUNO_CURSO,
    TP_COR_RACA,
    TP_SEXO,
    NU_ANO_NASCIMENTO,
    NU_IDADE,
    TP_NACIONALIDADE,
    CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN TP_DEFICIENCIA ELSE IN_DEFICIENCIA END AS IN_DEFICIENCIA,
    CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN IN_TGD_AUTISMO_INFANTIL ELSE IN_TGD_AUTISMO END AS IN_TGD_AUTISMO,
    TP_SITUACAO,
    DT_INGRESSO_CURSO,
    IN_INGRESSO_VESTIBULAR,
    IN_INGRESSO_ENEM,
    IN_APOIO_SOCIAL,
    IN_FINANCIAMENTO_ESTUDANTIL,
    NU_ANO_INGRESSO
FROM student_records
