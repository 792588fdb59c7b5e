-- Per yearly file and column, how many rows fill it.
    SELECT 'students' AS dataset, source_file, 'NU_ANO_CENSO' AS column_name, count(NU_ANO_CENSO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'CO_IES' AS column_name, count(CO_IES) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'TP_CATEGORIA_ADMINISTRATIVA' AS column_name, count(TP_CATEGORIA_ADMINISTRATIVA) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'TP_ORGANIZACAO_ACADEMICA' AS column_name, count(TP_ORGANIZACAO_ACADEMICA) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'CO_CURSO' AS column_name, count(CO_CURSO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'TP_TURNO' AS column_name, count(TP_TURNO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'TP_GRAU_ACADEMICO' AS column_name, count(TP_GRAU_ACADEMICO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'TP_MODALIDADE_ENSINO' AS column_name, count(TP_MODALIDADE_ENSINO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'TP_NIVEL_ACADEMICO' AS column_name, count(TP_NIVEL_ACADEMICO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'CO_CINE_ROTULO' AS column_name, count(CO_CINE_ROTULO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'CO_OCDE' AS column_name, count(CO_OCDE) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'ID_ALUNO' AS column_name, count(ID_ALUNO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'CO_ALUNO' AS column_name, count(CO_ALUNO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'CO_ALUNO_CURSO' AS column_name, count(CO_ALUNO_CURSO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'TP_COR_RACA' AS column_name, count(TP_COR_RACA) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'TP_SEXO' AS column_name, count(TP_SEXO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'NU_ANO_NASCIMENTO' AS column_name, count(NU_ANO_NASCIMENTO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'NU_IDADE' AS column_name, count(NU_IDADE) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'TP_NACIONALIDADE' AS column_name, count(TP_NACIONALIDADE) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'IN_DEFICIENCIA' AS column_name, count(IN_DEFICIENCIA) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'TP_DEFICIENCIA' AS column_name, count(TP_DEFICIENCIA) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'IN_TGD_AUTISMO' AS column_name, count(IN_TGD_AUTISMO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'IN_TGD_AUTISMO_INFANTIL' AS column_name, count(IN_TGD_AUTISMO_INFANTIL) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'TP_SITUACAO' AS column_name, count(TP_SITUACAO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'DT_INGRESSO_CURSO' AS column_name, count(DT_INGRESSO_CURSO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'IN_INGRESSO_VESTIBULAR' AS column_name, count(IN_INGRESSO_VESTIBULAR) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'IN_INGRESSO_ENEM' AS column_name, count(IN_INGRESSO_ENEM) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'IN_APOIO_SOCIAL' AS column_name, count(IN_APOIO_SOCIAL) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'IN_FINANCIAMENTO_ESTUDANTIL' AS column_name, count(IN_FINANCIAMENTO_ESTUDANTIL) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'students' AS dataset, source_file, 'NU_ANO_INGRESSO' AS column_name, count(NU_ANO_INGRESSO) AS filled, count(*) AS total FROM student_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'NU_ANO_CENSO' AS column_name, count(NU_ANO_CENSO) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'CO_IES' AS column_name, count(CO_IES) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'TP_CATEGORIA_ADMINISTRATIVA' AS column_name, count(TP_CATEGORIA_ADMINISTRATIVA) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'TP_ORGANIZACAO_ACADEMICA' AS column_name, count(TP_ORGANIZACAO_ACADEMICA) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'CO_DOCENTE_IES' AS column_name, count(CO_DOCENTE_IES) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'ID_DOCENTE' AS column_name, count(ID_DOCENTE) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'CO_DOCENTE' AS column_name, count(CO_DOCENTE) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'TP_SITUACAO' AS column_name, count(TP_SITUACAO) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'TP_ESCOLARIDADE' AS column_name, count(TP_ESCOLARIDADE) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'TP_REGIME_TRABALHO' AS column_name, count(TP_REGIME_TRABALHO) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'TP_SEXO' AS column_name, count(TP_SEXO) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'NU_ANO_NASCIMENTO' AS column_name, count(NU_ANO_NASCIMENTO) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'NU_IDADE' AS column_name, count(NU_IDADE) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'TP_COR_RACA' AS column_name, count(TP_COR_RACA) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'TP_NACIONALIDADE' AS column_name, count(TP_NACIONALIDADE) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'IN_DEFICIENCIA' AS column_name, count(IN_DEFICIENCIA) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'TP_DEFICIENCIA' AS column_name, count(TP_DEFICIENCIA) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'IN_ATUACAO_EAD' AS column_name, count(IN_ATUACAO_EAD) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'IN_ATUACAO_PESQUISA' AS column_name, count(IN_ATUACAO_PESQUISA) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'IN_SUBSTITUTO' AS column_name, count(IN_SUBSTITUTO) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
UNION ALL
    SELECT 'faculty' AS dataset, source_file, 'IN_VISITANTE' AS column_name, count(IN_VISITANTE) AS filled, count(*) AS total FROM faculty_records GROUP BY source_file
