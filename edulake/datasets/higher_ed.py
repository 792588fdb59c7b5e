"""Higher-education census: yearly layouts, renames, codebooks and published columns.

The 2017 release uses older names for a few columns; later releases use the current
layout, which every vintage is aligned to before the vintages are stacked.
"""

from __future__ import annotations

from dataclasses import dataclass

from edulake.functions import codebooks as cb


@dataclass(frozen=True)
class HigherEdDataset:
    name: str  # short dataset name used in reports: "students" or "faculty"
    job: str
    raw_table: str
    gold_name: str
    layout: tuple[str, ...]  # current layout (without source_file)
    renames: dict[int, dict[str, str]]  # vintage -> {old name: current name}
    person_id: str  # current name of the person identifier
    codebooks: dict[str, dict[str, str]]  # input column -> codebook (after the 'x' fill)
    outputs: tuple[tuple[str, str], ...]  # (published column, source: input column or a derived name)
    partition_by: tuple[str, ...] = ()

    @property
    def old_names(self) -> set[str]:
        return {old for mapping in self.renames.values() for old in mapping}

    @property
    def published_columns(self) -> list[str]:
        return [out for out, _ in self.outputs]


STUDENT_LAYOUT = (
    "NU_ANO_CENSO", "CO_IES", "TP_CATEGORIA_ADMINISTRATIVA", "TP_ORGANIZACAO_ACADEMICA", "CO_CURSO", "TP_TURNO",
    "TP_GRAU_ACADEMICO", "TP_MODALIDADE_ENSINO", "TP_NIVEL_ACADEMICO", "CO_CINE_ROTULO", "ID_ALUNO", "CO_ALUNO_CURSO",
    "TP_COR_RACA", "TP_SEXO", "NU_ANO_NASCIMENTO", "NU_IDADE", "TP_NACIONALIDADE", "IN_DEFICIENCIA", "IN_TGD_AUTISMO",
    "TP_SITUACAO", "DT_INGRESSO_CURSO", "IN_INGRESSO_VESTIBULAR", "IN_INGRESSO_ENEM", "IN_APOIO_SOCIAL",
    "IN_FINANCIAMENTO_ESTUDANTIL", "NU_ANO_INGRESSO",
)
# 2017 names -> current names, students.
STUDENT_RENAMES = {
    2017: {"CO_ALUNO": "ID_ALUNO", "TP_DEFICIENCIA": "IN_DEFICIENCIA", "IN_TGD_AUTISMO_INFANTIL": "IN_TGD_AUTISMO", "CO_OCDE": "CO_CINE_ROTULO"}
}

# Readable name -> coded column, students.
STUDENT_READABLE_NAMES = {
    "Categoria_Administrativa": "TP_CATEGORIA_ADMINISTRATIVA",
    "Organizacao_Academica": "TP_ORGANIZACAO_ACADEMICA",
    "Turno": "TP_TURNO",
    "Grau_Academico": "TP_GRAU_ACADEMICO",
    "Modalidade_Ensino": "TP_MODALIDADE_ENSINO",
    "Nivel_Academico": "TP_NIVEL_ACADEMICO",
    "Cor_Raca": "TP_COR_RACA",
    "Sexo": "TP_SEXO",
    "Idade": "NU_IDADE",
    "Nacionalidade": "TP_NACIONALIDADE",
    "Tem_Deficiencia": "IN_DEFICIENCIA",
    "Situacao": "TP_SITUACAO",
    "Ingressou_por_Vestibular": "IN_INGRESSO_VESTIBULAR",
    "Ingressou_por_Enem": "IN_INGRESSO_ENEM",
    "Apoio_Social": "IN_APOIO_SOCIAL",
}

FACULTY_LAYOUT = (
    "NU_ANO_CENSO", "CO_IES", "TP_CATEGORIA_ADMINISTRATIVA", "TP_ORGANIZACAO_ACADEMICA", "CO_DOCENTE_IES", "ID_DOCENTE",
    "TP_SITUACAO", "TP_ESCOLARIDADE", "TP_REGIME_TRABALHO", "TP_SEXO", "NU_ANO_NASCIMENTO", "NU_IDADE", "TP_COR_RACA",
    "TP_NACIONALIDADE", "IN_DEFICIENCIA", "IN_ATUACAO_EAD", "IN_ATUACAO_PESQUISA", "IN_SUBSTITUTO", "IN_VISITANTE",
)
# 2017 names -> current names, faculty.
FACULTY_RENAMES = {2017: {"CO_DOCENTE": "ID_DOCENTE", "TP_DEFICIENCIA": "IN_DEFICIENCIA"}}

# Administrative category: decoded by the codebook of the row's vintage.
CATEGORY_COLUMN = "TP_CATEGORIA_ADMINISTRATIVA"
CATEGORY_CODEBOOKS = {cb.CATEGORY_OLD_VINTAGE: cb.HIGHER_CATEGORIA_2017}
CATEGORY_DEFAULT = cb.HIGHER_CATEGORIA_2018

STUDENT_CODEBOOKS = {
    "TP_ORGANIZACAO_ACADEMICA": cb.HIGHER_ORGANIZACAO,
    "TP_TURNO": cb.HIGHER_TURNO,
    "TP_GRAU_ACADEMICO": cb.HIGHER_GRAU,
    "TP_MODALIDADE_ENSINO": cb.HIGHER_MODALIDADE,
    "TP_NIVEL_ACADEMICO": cb.HIGHER_NIVEL,
    "TP_COR_RACA": cb.HIGHER_COR_RACA,
    "TP_SEXO": cb.HIGHER_SEXO,
    "TP_NACIONALIDADE": cb.HIGHER_NACIONALIDADE,
    "IN_DEFICIENCIA": cb.HIGHER_DEFICIENCIA,
    "TP_SITUACAO": cb.STUDENT_SITUACAO,
    "IN_INGRESSO_VESTIBULAR": cb.STUDENT_YES_NO,
    "IN_INGRESSO_ENEM": cb.STUDENT_YES_NO,
    "IN_APOIO_SOCIAL": cb.STUDENT_YES_NO,
}

FACULTY_CODEBOOKS = {
    "TP_ORGANIZACAO_ACADEMICA": cb.HIGHER_ORGANIZACAO,
    "TP_SITUACAO": cb.FACULTY_SITUACAO,
    "TP_ESCOLARIDADE": cb.FACULTY_ESCOLARIDADE,
    "TP_REGIME_TRABALHO": cb.FACULTY_REGIME,
    "TP_COR_RACA": cb.HIGHER_COR_RACA,
    "TP_SEXO": cb.HIGHER_SEXO,
    "TP_NACIONALIDADE": cb.HIGHER_NACIONALIDADE,
    "IN_DEFICIENCIA": cb.HIGHER_DEFICIENCIA,
}

# Derived sources: "@year" 1 January of NU_ANO_CENSO, "@age" lenient NU_IDADE, "@band" its age band.
STUDENTS = HigherEdDataset(
    name="students",
    job="higher_ed_students",
    raw_table="student_records",
    gold_name="CensoSuperiorAlunos",
    layout=STUDENT_LAYOUT,
    renames=STUDENT_RENAMES,
    person_id="ID_ALUNO",
    codebooks=STUDENT_CODEBOOKS,
    outputs=(
        ("Ano", "@year"),
        ("Categoria_Administrativa", CATEGORY_COLUMN),
        ("Organizacao_Academica", "TP_ORGANIZACAO_ACADEMICA"),
        ("Turno", "TP_TURNO"),
        ("Grau_Academico", "TP_GRAU_ACADEMICO"),
        ("Modalidade_Ensino", "TP_MODALIDADE_ENSINO"),
        ("Nivel_Academico", "TP_NIVEL_ACADEMICO"),
        ("Cor_Raca", "TP_COR_RACA"),
        ("Sexo", "TP_SEXO"),
        ("Idade", "@age"),
        ("Grupo_de_Idade", "@band"),
        ("Nacionalidade", "TP_NACIONALIDADE"),
        ("Tem_Deficiencia", "IN_DEFICIENCIA"),
        ("Situacao", "TP_SITUACAO"),
        ("Ingressou_por_Vestibular", "IN_INGRESSO_VESTIBULAR"),
        ("Ingressou_por_Enem", "IN_INGRESSO_ENEM"),
        ("Apoio_Social", "IN_APOIO_SOCIAL"),
    ),
    partition_by=("Ano",),
)

FACULTY = HigherEdDataset(
    name="faculty",
    job="higher_ed_faculty",
    raw_table="faculty_records",
    gold_name="CensoSuperiorDocentes",
    layout=FACULTY_LAYOUT,
    renames=FACULTY_RENAMES,
    person_id="ID_DOCENTE",
    codebooks=FACULTY_CODEBOOKS,
    outputs=(
        ("Ano", "@year"),
        ("Categoria_Administrativa", CATEGORY_COLUMN),
        ("Organizacao_Academica", "TP_ORGANIZACAO_ACADEMICA"),
        ("Situacao", "TP_SITUACAO"),
        ("Escolaridade", "TP_ESCOLARIDADE"),
        ("Regime_Trabalho", "TP_REGIME_TRABALHO"),
        ("Cor_Raca", "TP_COR_RACA"),
        ("Sexo", "TP_SEXO"),
        ("Idade", "@age"),
        ("Grupo_de_Idade", "@band"),
        ("Nacionalidade", "TP_NACIONALIDADE"),
        ("Tem_Deficiencia", "IN_DEFICIENCIA"),
    ),
)
