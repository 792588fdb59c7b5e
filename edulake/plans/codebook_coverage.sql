-- Coded answers that no codebook labels, per dataset, column and code.
WITH known(dataset, column_name, vintage_key, code) AS (
    VALUES ('teachers', 'TP_SEXO', '', '1'),
    ('teachers', 'TP_SEXO', '', '2'),
    ('teachers', 'TP_COR_RACA', '', '0'),
    ('teachers', 'TP_COR_RACA', '', '1'),
    ('teachers', 'TP_COR_RACA', '', '2'),
    ('teachers', 'TP_COR_RACA', '', '3'),
    ('teachers', 'TP_COR_RACA', '', '4'),
    ('teachers', 'TP_COR_RACA', '', '5'),
    ('teachers', 'TP_NACIONALIDADE', '', '1'),
    ('teachers', 'TP_NACIONALIDADE', '', '2'),
    ('teachers', 'TP_NACIONALIDADE', '', '3'),
    ('teachers', 'TP_ZONA_RESIDENCIAL', '', '0'),
    ('teachers', 'TP_ZONA_RESIDENCIAL', '', '1'),
    ('teachers', 'TP_ZONA_RESIDENCIAL', '', '2'),
    ('teachers', 'TP_ZONA_RESIDENCIAL', '', '3'),
    ('teachers', 'TP_ESCOLARIDADE', '', '1'),
    ('teachers', 'TP_ESCOLARIDADE', '', '2'),
    ('teachers', 'TP_ESCOLARIDADE', '', '3'),
    ('teachers', 'TP_ESCOLARIDADE', '', '4'),
    ('teachers', 'TP_SITUACAO_CURSO_1', '', '0'),
    ('teachers', 'TP_SITUACAO_CURSO_1', '', '1'),
    ('teachers', 'TP_SITUACAO_CURSO_1', '', '2'),
    ('teachers', 'CO_AREA_CURSO_1', '', '0'),
    ('teachers', 'CO_AREA_CURSO_1', '', '1'),
    ('teachers', 'CO_AREA_CURSO_1', '', '2'),
    ('teachers', 'CO_AREA_CURSO_1', '', '3'),
    ('teachers', 'CO_AREA_CURSO_1', '', '4'),
    ('teachers', 'CO_AREA_CURSO_1', '', '5'),
    ('teachers', 'CO_AREA_CURSO_1', '', '6'),
    ('teachers', 'CO_AREA_CURSO_1', '', '7'),
    ('teachers', 'CO_AREA_CURSO_1', '', '8'),
    ('teachers', 'CO_AREA_CURSO_1', '', '9'),
    ('teachers', 'IN_LICENCIATURA_1', '', '0'),
    ('teachers', 'IN_LICENCIATURA_1', '', '1'),
    ('teachers', 'IN_LICENCIATURA_1', '', '2'),
    ('teachers', 'TP_SITUACAO_CURSO_2', '', '0'),
    ('teachers', 'TP_SITUACAO_CURSO_2', '', '1'),
    ('teachers', 'TP_SITUACAO_CURSO_2', '', '2'),
    ('teachers', 'CO_AREA_CURSO_2', '', '0'),
    ('teachers', 'CO_AREA_CURSO_2', '', '1'),
    ('teachers', 'CO_AREA_CURSO_2', '', '2'),
    ('teachers', 'CO_AREA_CURSO_2', '', '3'),
    ('teachers', 'CO_AREA_CURSO_2', '', '4'),
    ('teachers', 'CO_AREA_CURSO_2', '', '5'),
    ('teachers', 'CO_AREA_CURSO_2', '', '6'),
    ('teachers', 'CO_AREA_CURSO_2', '', '7'),
    ('teachers', 'CO_AREA_CURSO_2', '', '8'),
    ('teachers', 'CO_AREA_CURSO_2', '', '9'),
    ('teachers', 'IN_LICENCIATURA_2', '', '0'),
    ('teachers', 'IN_LICENCIATURA_2', '', '1'),
    ('teachers', 'IN_LICENCIATURA_2', '', '2'),
    ('teachers', 'TP_SITUACAO_CURSO_3', '', '0'),
    ('teachers', 'TP_SITUACAO_CURSO_3', '', '1'),
    ('teachers', 'TP_SITUACAO_CURSO_3', '', '2'),
    ('teachers', 'CO_AREA_CURSO_3', '', '0'),
    ('teachers', 'CO_AREA_CURSO_3', '', '1'),
    ('teachers', 'CO_AREA_CURSO_3', '', '2'),
    ('teachers', 'CO_AREA_CURSO_3', '', '3'),
    ('teachers', 'CO_AREA_CURSO_3', '', '4'),
    ('teachers', 'CO_AREA_CURSO_3', '', '5'),
    ('teachers', 'CO_AREA_CURSO_3', '', '6'),
    ('teachers', 'CO_AREA_CURSO_3', '', '7'),
    ('teachers', 'CO_AREA_CURSO_3', '', '8'),
    ('teachers', 'CO_AREA_CURSO_3', '', '9'),
    ('teachers', 'IN_LICENCIATURA_3', '', '0'),
    ('teachers', 'IN_LICENCIATURA_3', '', '1'),
    ('teachers', 'IN_LICENCIATURA_3', '', '2'),
    ('teachers', 'IN_ESPECIALIZACAO', '', '0'),
    ('teachers', 'IN_ESPECIALIZACAO', '', '1'),
    ('teachers', 'IN_ESPECIALIZACAO', '', '2'),
    ('teachers', 'IN_ESPECIALIZACAO', '', '3'),
    ('teachers', 'IN_MESTRADO', '', '0'),
    ('teachers', 'IN_MESTRADO', '', '1'),
    ('teachers', 'IN_MESTRADO', '', '2'),
    ('teachers', 'IN_MESTRADO', '', '3'),
    ('teachers', 'IN_DOUTORADO', '', '0'),
    ('teachers', 'IN_DOUTORADO', '', '1'),
    ('teachers', 'IN_DOUTORADO', '', '2'),
    ('teachers', 'IN_DOUTORADO', '', '3'),
    ('teachers', 'IN_POS_NENHUM', '', '0'),
    ('teachers', 'IN_POS_NENHUM', '', '1'),
    ('teachers', 'IN_POS_NENHUM', '', '2'),
    ('teachers', 'IN_POS_NENHUM', '', '3'),
    ('teachers', 'TP_TIPO_DOCENTE', '', '1'),
    ('teachers', 'TP_TIPO_DOCENTE', '', '2'),
    ('teachers', 'TP_TIPO_DOCENTE', '', '3'),
    ('teachers', 'TP_TIPO_DOCENTE', '', '4'),
    ('teachers', 'TP_TIPO_DOCENTE', '', '5'),
    ('teachers', 'TP_TIPO_DOCENTE', '', '6'),
    ('teachers', 'TP_TIPO_DOCENTE', '', '7'),
    ('teachers', 'TP_TIPO_DOCENTE', '', '8'),
    ('students', 'TP_ORGANIZACAO_ACADEMICA', '', 'x'),
    ('students', 'TP_ORGANIZACAO_ACADEMICA', '', '1'),
    ('students', 'TP_ORGANIZACAO_ACADEMICA', '', '2'),
    ('students', 'TP_ORGANIZACAO_ACADEMICA', '', '3'),
    ('students', 'TP_ORGANIZACAO_ACADEMICA', '', '4'),
    ('students', 'TP_ORGANIZACAO_ACADEMICA', '', '5'),
    ('students', 'TP_TURNO', '', 'x'),
    ('students', 'TP_TURNO', '', '1'),
    ('students', 'TP_TURNO', '', '2'),
    ('students', 'TP_TURNO', '', '3'),
    ('students', 'TP_TURNO', '', '4'),
    ('students', 'TP_GRAU_ACADEMICO', '', 'x'),
    ('students', 'TP_GRAU_ACADEMICO', '', '1'),
    ('students', 'TP_GRAU_ACADEMICO', '', '2'),
    ('students', 'TP_GRAU_ACADEMICO', '', '3'),
    ('students', 'TP_GRAU_ACADEMICO', '', '4'),
    ('students', 'TP_GRAU_ACADEMICO', '', '5'),
    ('students', 'TP_MODALIDADE_ENSINO', '', 'x'),
    ('students', 'TP_MODALIDADE_ENSINO', '', '1'),
    ('students', 'TP_MODALIDADE_ENSINO', '', '2'),
    ('students', 'TP_NIVEL_ACADEMICO', '', 'x'),
    ('students', 'TP_NIVEL_ACADEMICO', '', '1'),
    ('students', 'TP_NIVEL_ACADEMICO', '', '2'),
    ('students', 'TP_COR_RACA', '', 'x'),
    ('students', 'TP_COR_RACA', '', '0'),
    ('students', 'TP_COR_RACA', '', '1'),
    ('students', 'TP_COR_RACA', '', '2'),
    ('students', 'TP_COR_RACA', '', '3'),
    ('students', 'TP_COR_RACA', '', '4'),
    ('students', 'TP_COR_RACA', '', '5'),
    ('students', 'TP_COR_RACA', '', '9'),
    ('students', 'TP_SEXO', '', 'x'),
    ('students', 'TP_SEXO', '', '1'),
    ('students', 'TP_SEXO', '', '2'),
    ('students', 'TP_NACIONALIDADE', '', 'x'),
    ('students', 'TP_NACIONALIDADE', '', '1'),
    ('students', 'TP_NACIONALIDADE', '', '2'),
    ('students', 'TP_NACIONALIDADE', '', '3'),
    ('students', 'IN_DEFICIENCIA', '', 'x'),
    ('students', 'IN_DEFICIENCIA', '', '0'),
    ('students', 'IN_DEFICIENCIA', '', '1'),
    ('students', 'IN_DEFICIENCIA', '', '9'),
    ('students', 'TP_SITUACAO', '', 'x'),
    ('students', 'TP_SITUACAO', '', '2'),
    ('students', 'TP_SITUACAO', '', '3'),
    ('students', 'TP_SITUACAO', '', '4'),
    ('students', 'TP_SITUACAO', '', '5'),
    ('students', 'TP_SITUACAO', '', '6'),
    ('students', 'TP_SITUACAO', '', '7'),
    ('students', 'IN_INGRESSO_VESTIBULAR', '', 'x'),
    ('students', 'IN_INGRESSO_VESTIBULAR', '', '0'),
    ('students', 'IN_INGRESSO_VESTIBULAR', '', '1'),
    ('students', 'IN_INGRESSO_ENEM', '', 'x'),
    ('students', 'IN_INGRESSO_ENEM', '', '0'),
    ('students', 'IN_INGRESSO_ENEM', '', '1'),
    ('students', 'IN_APOIO_SOCIAL', '', 'x'),
    ('students', 'IN_APOIO_SOCIAL', '', '0'),
    ('students', 'IN_APOIO_SOCIAL', '', '1'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', 'x'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '1'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '2'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '3'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '4'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '5'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '6'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '7'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', 'x'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '1'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '2'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '3'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '4'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '5'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '6'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '7'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '8'),
    ('students', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '9'),
    ('faculty', 'TP_ORGANIZACAO_ACADEMICA', '', 'x'),
    ('faculty', 'TP_ORGANIZACAO_ACADEMICA', '', '1'),
    ('faculty', 'TP_ORGANIZACAO_ACADEMICA', '', '2'),
    ('faculty', 'TP_ORGANIZACAO_ACADEMICA', '', '3'),
    ('faculty', 'TP_ORGANIZACAO_ACADEMICA', '', '4'),
    ('faculty', 'TP_ORGANIZACAO_ACADEMICA', '', '5'),
    ('faculty', 'TP_SITUACAO', '', 'x'),
    ('faculty', 'TP_SITUACAO', '', '1'),
    ('faculty', 'TP_SITUACAO', '', '2'),
    ('faculty', 'TP_SITUACAO', '', '3'),
    ('faculty', 'TP_SITUACAO', '', '4'),
    ('faculty', 'TP_SITUACAO', '', '5'),
    ('faculty', 'TP_SITUACAO', '', '6'),
    ('faculty', 'TP_ESCOLARIDADE', '', 'x'),
    ('faculty', 'TP_ESCOLARIDADE', '', '1'),
    ('faculty', 'TP_ESCOLARIDADE', '', '2'),
    ('faculty', 'TP_ESCOLARIDADE', '', '3'),
    ('faculty', 'TP_ESCOLARIDADE', '', '4'),
    ('faculty', 'TP_ESCOLARIDADE', '', '5'),
    ('faculty', 'TP_REGIME_TRABALHO', '', 'x'),
    ('faculty', 'TP_REGIME_TRABALHO', '', '0'),
    ('faculty', 'TP_REGIME_TRABALHO', '', '1'),
    ('faculty', 'TP_REGIME_TRABALHO', '', '2'),
    ('faculty', 'TP_REGIME_TRABALHO', '', '3'),
    ('faculty', 'TP_REGIME_TRABALHO', '', '4'),
    ('faculty', 'TP_COR_RACA', '', 'x'),
    ('faculty', 'TP_COR_RACA', '', '0'),
    ('faculty', 'TP_COR_RACA', '', '1'),
    ('faculty', 'TP_COR_RACA', '', '2'),
    ('faculty', 'TP_COR_RACA', '', '3'),
    ('faculty', 'TP_COR_RACA', '', '4'),
    ('faculty', 'TP_COR_RACA', '', '5'),
    ('faculty', 'TP_COR_RACA', '', '9'),
    ('faculty', 'TP_SEXO', '', 'x'),
    ('faculty', 'TP_SEXO', '', '1'),
    ('faculty', 'TP_SEXO', '', '2'),
    ('faculty', 'TP_NACIONALIDADE', '', 'x'),
    ('faculty', 'TP_NACIONALIDADE', '', '1'),
    ('faculty', 'TP_NACIONALIDADE', '', '2'),
    ('faculty', 'TP_NACIONALIDADE', '', '3'),
    ('faculty', 'IN_DEFICIENCIA', '', 'x'),
    ('faculty', 'IN_DEFICIENCIA', '', '0'),
    ('faculty', 'IN_DEFICIENCIA', '', '1'),
    ('faculty', 'IN_DEFICIENCIA', '', '9'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', 'x'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '1'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '2'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '3'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '4'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '5'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '6'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', '2017', '7'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', 'x'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '1'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '2'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '3'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '4'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '5'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '6'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '7'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '8'),
    ('faculty', 'TP_CATEGORIA_ADMINISTRATIVA', 'later', '9')
    UNION ALL
    SELECT 'teachers', 'CO_CURSO_1', '', code FROM course_codes
    UNION ALL
    SELECT 'teachers', 'CO_CURSO_2', '', code FROM course_codes
    UNION ALL
    SELECT 'teachers', 'CO_CURSO_3', '', code FROM course_codes
),
vals AS (
    SELECT 'teachers' AS dataset, 'TP_SEXO' AS column_name, '' AS vintage_key, TP_SEXO AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'TP_COR_RACA' AS column_name, '' AS vintage_key, TP_COR_RACA AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'TP_NACIONALIDADE' AS column_name, '' AS vintage_key, TP_NACIONALIDADE AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'TP_ZONA_RESIDENCIAL' AS column_name, '' AS vintage_key, TP_ZONA_RESIDENCIAL AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'TP_ESCOLARIDADE' AS column_name, '' AS vintage_key, TP_ESCOLARIDADE AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'TP_SITUACAO_CURSO_1' AS column_name, '' AS vintage_key, TP_SITUACAO_CURSO_1 AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'CO_AREA_CURSO_1' AS column_name, '' AS vintage_key, CO_AREA_CURSO_1 AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'IN_LICENCIATURA_1' AS column_name, '' AS vintage_key, IN_LICENCIATURA_1 AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'TP_SITUACAO_CURSO_2' AS column_name, '' AS vintage_key, TP_SITUACAO_CURSO_2 AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'CO_AREA_CURSO_2' AS column_name, '' AS vintage_key, CO_AREA_CURSO_2 AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'IN_LICENCIATURA_2' AS column_name, '' AS vintage_key, IN_LICENCIATURA_2 AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'TP_SITUACAO_CURSO_3' AS column_name, '' AS vintage_key, TP_SITUACAO_CURSO_3 AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'CO_AREA_CURSO_3' AS column_name, '' AS vintage_key, CO_AREA_CURSO_3 AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'IN_LICENCIATURA_3' AS column_name, '' AS vintage_key, IN_LICENCIATURA_3 AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'IN_ESPECIALIZACAO' AS column_name, '' AS vintage_key, IN_ESPECIALIZACAO AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'IN_MESTRADO' AS column_name, '' AS vintage_key, IN_MESTRADO AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'IN_DOUTORADO' AS column_name, '' AS vintage_key, IN_DOUTORADO AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'IN_POS_NENHUM' AS column_name, '' AS vintage_key, IN_POS_NENHUM AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'TP_TIPO_DOCENTE' AS column_name, '' AS vintage_key, TP_TIPO_DOCENTE AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'CO_CURSO_1' AS column_name, '' AS vintage_key, CO_CURSO_1 AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'CO_CURSO_2' AS column_name, '' AS vintage_key, CO_CURSO_2 AS code FROM teacher_census
    UNION ALL
    SELECT 'teachers' AS dataset, 'CO_CURSO_3' AS column_name, '' AS vintage_key, CO_CURSO_3 AS code FROM teacher_census
    UNION ALL
    SELECT 'students' AS dataset, 'TP_CATEGORIA_ADMINISTRATIVA' AS column_name, CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN '2017' ELSE 'later' END AS vintage_key, TP_CATEGORIA_ADMINISTRATIVA AS code FROM student_records
    UNION ALL
    SELECT 'students' AS dataset, 'TP_ORGANIZACAO_ACADEMICA' AS column_name, '' AS vintage_key, TP_ORGANIZACAO_ACADEMICA AS code FROM student_records
    UNION ALL
    SELECT 'students' AS dataset, 'TP_TURNO' AS column_name, '' AS vintage_key, TP_TURNO AS code FROM student_records
    UNION ALL
    SELECT 'students' AS dataset, 'TP_GRAU_ACADEMICO' AS column_name, '' AS vintage_key, TP_GRAU_ACADEMICO AS code FROM student_records
    UNION ALL
    SELECT 'students' AS dataset, 'TP_MODALIDADE_ENSINO' AS column_name, '' AS vintage_key, TP_MODALIDADE_ENSINO AS code FROM student_records
    UNION ALL
    SELECT 'students' AS dataset, 'TP_NIVEL_ACADEMICO' AS column_name, '' AS vintage_key, TP_NIVEL_ACADEMICO AS code FROM student_records
    UNION ALL
    SELECT 'students' AS dataset, 'TP_COR_RACA' AS column_name, '' AS vintage_key, TP_COR_RACA AS code FROM student_records
    UNION ALL
    SELECT 'students' AS dataset, 'TP_SEXO' AS column_name, '' AS vintage_key, TP_SEXO AS code FROM student_records
    UNION ALL
    SELECT 'students' AS dataset, 'TP_NACIONALIDADE' AS column_name, '' AS vintage_key, TP_NACIONALIDADE AS code FROM student_records
    UNION ALL
    SELECT 'students' AS dataset, 'IN_DEFICIENCIA' AS column_name, '' AS vintage_key, CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN TP_DEFICIENCIA ELSE IN_DEFICIENCIA END AS code FROM student_records
    UNION ALL
    SELECT 'students' AS dataset, 'TP_SITUACAO' AS column_name, '' AS vintage_key, TP_SITUACAO AS code FROM student_records
    UNION ALL
    SELECT 'students' AS dataset, 'IN_INGRESSO_VESTIBULAR' AS column_name, '' AS vintage_key, IN_INGRESSO_VESTIBULAR AS code FROM student_records
    UNION ALL
    SELECT 'students' AS dataset, 'IN_INGRESSO_ENEM' AS column_name, '' AS vintage_key, IN_INGRESSO_ENEM AS code FROM student_records
    UNION ALL
    SELECT 'students' AS dataset, 'IN_APOIO_SOCIAL' AS column_name, '' AS vintage_key, IN_APOIO_SOCIAL AS code FROM student_records
    UNION ALL
    SELECT 'faculty' AS dataset, 'TP_CATEGORIA_ADMINISTRATIVA' AS column_name, CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN '2017' ELSE 'later' END AS vintage_key, TP_CATEGORIA_ADMINISTRATIVA AS code FROM faculty_records
    UNION ALL
    SELECT 'faculty' AS dataset, 'TP_ORGANIZACAO_ACADEMICA' AS column_name, '' AS vintage_key, TP_ORGANIZACAO_ACADEMICA AS code FROM faculty_records
    UNION ALL
    SELECT 'faculty' AS dataset, 'TP_SITUACAO' AS column_name, '' AS vintage_key, TP_SITUACAO AS code FROM faculty_records
    UNION ALL
    SELECT 'faculty' AS dataset, 'TP_ESCOLARIDADE' AS column_name, '' AS vintage_key, TP_ESCOLARIDADE AS code FROM faculty_records
    UNION ALL
    SELECT 'faculty' AS dataset, 'TP_REGIME_TRABALHO' AS column_name, '' AS vintage_key, TP_REGIME_TRABALHO AS code FROM faculty_records
    UNION ALL
    SELECT 'faculty' AS dataset, 'TP_COR_RACA' AS column_name, '' AS vintage_key, TP_COR_RACA AS code FROM faculty_records
    UNION ALL
    SELECT 'faculty' AS dataset, 'TP_SEXO' AS column_name, '' AS vintage_key, TP_SEXO AS code FROM faculty_records
    UNION ALL
    SELECT 'faculty' AS dataset, 'TP_NACIONALIDADE' AS column_name, '' AS vintage_key, TP_NACIONALIDADE AS code FROM faculty_records
    UNION ALL
    SELECT 'faculty' AS dataset, 'IN_DEFICIENCIA' AS column_name, '' AS vintage_key, CASE WHEN TRY_CAST(NULLIF(regexp_extract(source_file, '((?:19|20)\d{2})', 1), '') AS INTEGER) = 2017 THEN TP_DEFICIENCIA ELSE IN_DEFICIENCIA END AS code FROM faculty_records
)
SELECT v.dataset, v.column_name, v.code, count(*) AS rows
FROM vals v
WHERE v.code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.dataset = v.dataset AND k.column_name = v.column_name AND k.vintage_key = v.vintage_key AND k.code = v.code)
GROUP BY v.dataset, v.column_name, v.code
