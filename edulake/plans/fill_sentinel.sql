-- Enrollment rows with null in every text column replaced by 'x'.
SELECT
    coalesce(source_file, 'x') AS source_file,
    coalesce(NU_ANO_CENSO, 'x') AS NU_ANO_CENSO,
    CO_IES,
    coalesce(TP_CATEGORIA_ADMINISTRATIVA, 'x') AS TP_CATEGORIA_ADMINISTRATIVA,
    coalesce(TP_ORGANIZACAO_ACADEMICA, 'x') AS TP_ORGANIZACAO_ACADEMICA,
    CO_CURSO,
    coalesce(TP_TURNO, 'x') AS TP_TURNO,
    coalesce(TP_GRAU_ACADEMICO, 'x') AS TP_GRAU_ACADEMICO,
    coalesce(TP_MODALIDADE_ENSINO, 'x') AS TP_MODALIDADE_ENSINO,
    coalesce(TP_NIVEL_ACADEMICO, 'x') AS TP_NIVEL_ACADEMICO,
    coalesce(CO_CINE_ROTULO, 'x') AS CO_CINE_ROTULO,
    coalesce(CO_OCDE, 'x') AS CO_OCDE,
    ID_ALUNO,
    CO_ALUNO,
    CO_ALUNO_CURSO,
    coalesce(TP_COR_RACA, 'x') AS TP_COR_RACA,
    coalesce(TP_SEXO, 'x') AS TP_SEXO,
    coalesce(NU_ANO_NASCIMENTO, 'x') AS NU_ANO_NASCIMENTO,
    coalesce(NU_IDADE, 'x') AS NU_IDADE,
    coalesce(TP_NACIONALIDADE, 'x') AS TP_NACIONALIDADE,
    coalesce(IN_DEFICIENCIA, 'x') AS IN_DEFICIENCIA,
    coalesce(TP_DEFICIENCIA, 'x') AS TP_DEFICIENCIA,
    coalesce(IN_TGD_AUTISMO, 'x') AS IN_TGD_AUTISMO,
    coalesce(IN_TGD_AUTISMO_INFANTIL, 'x') AS IN_TGD_AUTISMO_INFANTIL,
    coalesce(TP_SITUACAO, 'x') AS TP_SITUACAO,
    coalesce(DT_INGRESSO_CURSO, 'x') AS DT_INGRESSO_CURSO,
    coalesce(IN_INGRESSO_VESTIBULAR, 'x') AS IN_INGRESSO_VESTIBULAR,
    coalesce(IN_INGRESSO_ENEM, 'x') AS IN_INGRESSO_ENEM,
    coalesce(IN_APOIO_SOCIAL, 'x') AS IN_APOIO_SOCIAL,
    coalesce(IN_FINANCIAMENTO_ESTUDANTIL, 'x') AS IN_FINANCIAMENTO_ESTUDANTIL,
    coalesce(NU_ANO_INGRESSO, 'x') AS NU_ANO_INGRESSO
FROM student_records
