"""Reports that bring several censuses, years or fetches together.

* ``survey_revisions`` - published survey values that changed between two fetches of an address.
* ``school_teacher_turnover`` - teachers who stay at their school, move or leave from year to year.
* ``institution_staffing`` - students against teaching staff per institution and year.
* ``municipal_education_profile`` - teachers and four household surveys per municipality and year.

Persons are counted after one aggregation by person, so an institution or municipality with a large share of the
rows spreads over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edulake.functions import codebooks as cb
from edulake.functions.scalars import file_year, year_to_date
from edulake.plans.survey import EARLY_ATTENDANCE, ILLITERACY, POPULATION, YEARS_OF_STUDY, SurveyTable, survey_silver
from edulake.sources import payloads as pl
from edulake.sources.raw import read_raw

RECORD_ID = ("D1C", "D2C", "D3C", "D4C", "D5C")


def revisions(payloads: DataFrame) -> DataFrame:
    """Records that differ between consecutive accepted fetches of an address.

    Each fetch is compared with the accepted one before it. A record is known by its five dimension codes, nulls
    equal; of repeated ones in a response the last counts.
    """
    flagged = pl.with_acceptance(payloads).where("accepted")
    fetches = Window.partitionBy("url").orderBy("fetched_at", "request_id")
    pairs = flagged.select("url", "request_id", F.lag("request_id").over(fetches).alias("previous_request_id")).where("previous_request_id is not null")
    # Each response is read once, as the newer and as the older one of its pairs.
    roles = F.inline(
        F.array(
            F.struct(F.col("request_id").alias("of_request"), F.lit(True).alias("newer")),
            F.struct(F.col("previous_request_id").alias("of_request"), F.lit(False).alias("newer")),
        )
    )
    records = pl.records_of(flagged, ("request_id",)).groupBy("request_id", *RECORD_ID).agg(F.max_by("V", "record_no").alias("V"))
    sides = records.withColumnRenamed("request_id", "of_request").join(pairs.select("*", roles), "of_request")
    newer = F.col("newer")
    compared = sides.groupBy("url", "request_id", "previous_request_id", *RECORD_ID).agg(
        F.bool_or(newer).alias("in_newer"),
        F.bool_or(~newer).alias("in_older"),
        F.max(F.when(~newer, F.col("V"))).alias("V_antes"),
        F.max(F.when(newer, F.col("V"))).alias("V_depois"),
    )
    change = F.when(~F.col("in_older"), "added").when(~F.col("in_newer"), "removed").when(~F.col("V_antes").eqNullSafe(F.col("V_depois")), "changed")
    found = compared.withColumn("change", change).where("change is not null")
    return found.select("url", "request_id", "previous_request_id", *RECORD_ID, "change", "V_antes", "V_depois")


def survey_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published survey values that changed when their address was fetched again."""
    return revisions(read_raw(spark, data_dir, "survey_payloads"))


def school_teacher_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and year: how many of its teachers stay, move to another school or leave in the next year."""
    census = read_raw(spark, data_dir, "teacher_census").select(file_year("source_file").alias("ano"), "CO_ENTIDADE", "ID_DOCENTE")
    years = census.select((F.col("ano") - 1).alias("ano")).distinct()
    at_school = census.groupBy("ID_DOCENTE", "CO_ENTIDADE").agg(F.collect_set("ano").alias("years_here"))
    anywhere = census.groupBy("ID_DOCENTE").agg(F.collect_set("ano").alias("years_anywhere"))
    taught = at_school.join(anywhere, "ID_DOCENTE").select("*", F.explode("years_here").alias("ano"))
    following = lambda years_of: F.array_contains(years_of, F.col("ano") + 1)
    stays, returns = following("years_here"), following("years_anywhere")
    counts = taught.groupBy("CO_ENTIDADE", "ano").agg(
        F.count("*").alias("docentes"),
        F.count_if(stays).alias("ficaram"),
        F.count_if(returns & ~stays).alias("mudaram"),
        F.count_if(~returns).alias("sairam"),
    )
    return counts.join(years, "ano", "left_semi").select(
        "CO_ENTIDADE", "ano", "docentes", "ficaram", "mudaram", "sairam", (F.col("ficaram") / F.col("docentes")).alias("permanencia")
    )


def _persons(records: DataFrame, old_id: str, current_id: str, counted: Column, special: Column, names: tuple[str, str]) -> DataFrame:
    """Per year and institution: distinct persons with a ``counted`` row, and with one that is ``special`` too."""
    year = file_year("source_file")
    person = F.when(year == cb.CATEGORY_OLD_VINTAGE, F.col(old_id)).otherwise(F.col(current_id))
    by_person = records.groupBy(year.alias("ano"), "CO_IES", person.alias("person")).agg(
        F.coalesce(F.bool_or(counted), F.lit(False)).alias("counted"), F.coalesce(F.bool_or(counted & special), F.lit(False)).alias("special")
    )
    known = F.col("person").isNotNull()
    return by_person.groupBy("ano", "CO_IES").agg(F.count_if(known & F.col("counted")).alias(names[0]), F.count_if(known & F.col("special")).alias(names[1]))


def institution_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per institution and year: current students and active teachers, with distance students and doctors among them."""
    students = _persons(
        read_raw(spark, data_dir, "student_records"), "CO_ALUNO", "ID_ALUNO",
        F.col("TP_SITUACAO") == "2", F.col("TP_MODALIDADE_ENSINO") == "2", ("alunos", "alunos_ead"),
    )
    staff = _persons(
        read_raw(spark, data_dir, "faculty_records"), "CO_DOCENTE", "ID_DOCENTE",
        F.col("TP_SITUACAO") == "1", F.col("TP_ESCOLARIDADE") == "5", ("docentes", "doutores"),
    )
    both = students.join(staff, ["ano", "CO_IES"], "full").na.fill(0, ["alunos", "alunos_ead", "docentes", "doutores"])
    return both.withColumn("alunos_por_docente", F.try_divide("alunos", "docentes"))


#: Column of the municipal profile -> survey table and the labels that it takes, by output column of that table.
PROFILE = {
    "populacao": (POPULATION, {"Grupo_de_Idade": "Total", "Sexo": "Total"}),
    "analfabetismo": (ILLITERACY, {"Grupo_de_Idade": "15 anos ou mais", "Sexo": "Total"}),
    "anos_estudo": (YEARS_OF_STUDY, {"Grupo_de_Idade": "25 anos ou mais", "Cor_raca": "Total"}),
    "criancas_na_escola": (EARLY_ATTENDANCE, {"Grupo_de_Idade": "Total", "Frequenta_Escola_Creche": "Sim"}),
}
MUNICIPAL_LEVEL = "6"


def _municipal_values(payloads: DataFrame, name: str, survey: SurveyTable, labels: dict[str, str]) -> DataFrame:
    """``name`` per municipality and year; a row without these labels still names its municipality and year."""
    of_table = payloads.where(F.col("table_code") == survey.table_code)
    rows = survey_silver(pl.payload_records(of_table), pl.classified(of_table), survey)
    chosen = reduce(lambda a, b: a & b, (F.col(column) == label for column, label in labels.items()))
    municipality = F.when(F.col("Unidade").rlike(r"^\s*\d+\s*$"), F.trim("Unidade").try_cast("long"))
    return rows.groupBy(municipality.alias("CO_MUNICIPIO"), "Ano").agg(F.max(F.when(chosen, F.col("Valor"))).alias(name))


def municipal_education_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per municipality and year: teachers, people, illiteracy, years of study and children at school."""
    payloads = read_raw(spark, data_dir, "survey_payloads").where(F.col("territorial_level") == MUNICIPAL_LEVEL)
    census = read_raw(spark, data_dir, "teacher_census").select("CO_MUNICIPIO", year_to_date("NU_ANO_CENSO").alias("Ano"), "ID_DOCENTE")
    parts = [census.distinct().groupBy("CO_MUNICIPIO", "Ano").agg(F.count("ID_DOCENTE").alias("docentes"))]
    parts += [_municipal_values(payloads, name, *chosen) for name, chosen in PROFILE.items()]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    profile = stacked.where("CO_MUNICIPIO is not null and Ano is not null").groupBy("CO_MUNICIPIO", "Ano")
    profile = profile.agg(F.coalesce(F.max("docentes"), F.lit(0)).alias("docentes"), *(F.max(name).alias(name) for name in PROFILE))
    per_thousand = F.try_divide(1000 * F.col("docentes"), "populacao").alias("docentes_por_mil")
    return profile.select("CO_MUNICIPIO", "Ano", "docentes", "populacao", per_thousand, "analfabetismo", "anos_estudo", "criancas_na_escola")
