-- Student records with copies of their coded columns under readable names.
SELECT *, TP_CATEGORIA_ADMINISTRATIVA AS Categoria_Administrativa, TP_ORGANIZACAO_ACADEMICA AS Organizacao_Academica, TP_TURNO AS Turno,
       TP_GRAU_ACADEMICO AS Grau_Academico, TP_MODALIDADE_ENSINO AS Modalidade_Ensino, TP_NIVEL_ACADEMICO AS Nivel_Academico, TP_COR_RACA AS Cor_Raca,
       TP_SEXO AS Sexo, NU_IDADE AS Idade, TP_NACIONALIDADE AS Nacionalidade, IN_DEFICIENCIA AS Tem_Deficiencia, TP_SITUACAO AS Situacao,
       IN_INGRESSO_VESTIBULAR AS Ingressou_por_Vestibular, IN_INGRESSO_ENEM AS Ingressou_por_Enem, IN_APOIO_SOCIAL AS Apoio_Social
FROM student_records
