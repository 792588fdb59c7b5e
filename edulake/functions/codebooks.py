"""Codebooks that turn coded census answers into labels.

Each codebook maps a code (text, matched exactly) to its published label. They are
scoped by dataset, because the same field means different things in different
censuses: sex '1' is male in the school census and female in the higher-education
census, and enrollment status differs between students and faculty.

The school-census course codebook (256 entries) is input data, read as a table.
"""

from __future__ import annotations

# School census, teachers: codebooks keyed by output column.
SCHOOL_SEXO = {"1": "Masculino", "2": "Feminino"}
SCHOOL_COR_RACA = {"0": "Não Declarada", "1": "Branca", "2": "Preta", "3": "Parda", "4": "Amarela", "5": "Indígena"}
SCHOOL_NACIONALIDADE = {"1": "Brasileira", "2": "Brasileira - nascido no exterior ou naturalizado", "3": "Estrangeira"}
SCHOOL_ZONA_RESIDENCIAL = {"0": "Não Aplicável", "1": "Urbana", "2": "Rural", "3": "Não consta"}
SCHOOL_ESCOLARIDADE = {
    "1": "Ensino Fundamental Incompleto",
    "2": "Ensino Fundamental Completo",
    "3": "Ensino Médio Completo",
    "4": "Ensino Superior Completo",
}
SCHOOL_SITUACAO_CURSO = {"0": "Não consta", "1": "Concluído", "2": "Em andamento"}
SCHOOL_AREA_CURSO = {
    "0": "Não consta",
    "1": "Educação",
    "2": "Humanidades e Artes",
    "3": "Ciências sociais, negócios e direitos",
    "4": "Ciências, Matemática e Computação",
    "5": "Engenharia, Produção e Construção",
    "6": "Agricultura e Veterinária",
    "7": "Saúde e Bem-estar Social",
    "8": "Serviços",
    "9": "Outros",
}
SCHOOL_LICENCIATURA = {"0": "Não", "1": "Sim", "2": "Não consta"}
SCHOOL_POS_GRADUACAO = {"0": "Não", "1": "Sim", "2": "Não Aplicável (Curso Superior Não Concluído)", "3": "Não consta"}
SCHOOL_FUNCAO = {
    "1": "Docente",
    "2": "Auxiliar/Assistente Educacional",
    "3": "Profissional/Monitor de atividade complementar",
    "4": "Tradutor Intérprete de Libras",
    "5": "Docente Titular - Coordenador de Tutoria EAD",
    "6": "Docente Tutor - Auxiliar EAD",
    "7": "Guia intérprete",
    "8": "Profissional de Apoio Escolar para Alunos com Deficiência",
}

# Higher-education census (students and faculty): codebooks keyed by input column.
# 'x' is the sentinel that replaces null before decoding.
HIGHER_CATEGORIA_2017 = {
    "x": "Não consta",
    "1": "Pública Federal",
    "2": "Pública Estadual",
    "3": "Pública Municipal",
    "4": "Privada com fins lucrativos",
    "5": "Privada sem fins lucrativos",
    "6": "Privada confessional",
    "7": "Especial",
}
HIGHER_CATEGORIA_2018 = {
    "x": "Não consta",
    "1": "Pública Federal",
    "2": "Pública Estadual",
    "3": "Pública Municipal",
    "4": "Privada com fins lucrativos",
    "5": "Privada sem fins lucrativos",
    "6": "Privada - Particular em sentido estrito",
    "7": "Especial",
    "8": "Privada comunitária",
    "9": "Privada confessional",
}
HIGHER_ORGANIZACAO = {
    "x": "Não consta",
    "1": "Universidade",
    "2": "Centro Universitário",
    "3": "Faculdade",
    "4": "Instituto Federal de Educação, Ciência e Tecnologia",
    "5": "Centro Federal de Educação Tecnológica",
}
HIGHER_TURNO = {"x": "Não Aplicável - Ead", "1": "Matutino", "2": "Vespertino", "3": "Noturno", "4": "Integral"}
HIGHER_GRAU = {
    "x": "Não consta",
    "1": "Não aplicável",
    "2": "Bacharelado",
    "3": "Licenciatura",
    "4": "Tecnológico",
    "5": "Bacharelado e licenciatura",
}
HIGHER_MODALIDADE = {"x": "Não consta", "1": "Presencial", "2": "Curso a distância"}
HIGHER_NIVEL = {"x": "Não consta", "1": "Graduação", "2": "Sequencial de formação específica"}
HIGHER_COR_RACA = {
    "x": "Não consta",
    "0": "Não quis declarar",
    "1": "Branca",
    "2": "Preta",
    "3": "Parda",
    "4": "Amarela",
    "5": "Indígena",
    "9": "Não resposta",
}
HIGHER_SEXO = {"x": "Não consta", "1": "Feminino", "2": "Masculino"}
HIGHER_NACIONALIDADE = {
    "x": "Não consta",
    "1": "Brasileira",
    "2": "Brasileira - nascido no exterior ou naturalizado",
    "3": "Estrangeira",
}
HIGHER_DEFICIENCIA = {"x": "Não consta", "0": "Não", "1": "Sim", "9": "Não resposta"}
STUDENT_SITUACAO = {
    "x": "Não consta",
    "2": "Cursando",
    "3": "Matrícula trancada",
    "4": "Desvinculado do curso",
    "5": "Transferido",
    "6": "Formado",
    "7": "Falecido",
}
STUDENT_YES_NO = {"x": "Não consta", "0": "Não", "1": "Sim"}
FACULTY_SITUACAO = {
    "x": "Não consta",
    "1": "Em exercício",
    "2": "Afastado para qualificação",
    "3": "Afastado para exercício em outros órgãos/entidades",
    "4": "Afastado por outros motivos",
    "5": "Afastado para tratamento de saúde",
    "6": "Falecido",
}
FACULTY_ESCOLARIDADE = {
    "x": "Não consta",
    "1": "Sem Graduação",
    "2": "Graduação",
    "3": "Especialização",
    "4": "Mestrado",
    "5": "Doutorado",
}
FACULTY_REGIME = {
    "x": "Não consta",
    "0": "Não informado",
    "1": "Tempo Integral com dedicação exclusiva",
    "2": "Tempo Integral sem dedicação exclusiva",
    "3": "Tempo Parcial",
    "4": "Horista",
}

# Household survey, early attendance: strict relabelling of the attendance answer.
SURVEY_ATTENDANCE = {
    "Frequenta escola ou creche": "Sim",
    "Não frequenta escola ou creche": "Não",
    "Total": "Total",
}

# The vintage whose administrative-category codes differ from later releases.
CATEGORY_OLD_VINTAGE = 2017
