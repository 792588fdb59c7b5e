"""Reports that follow answers, students and money over the years, and a table of students safe to release.

* ``answer_drift`` - coded columns whose answers shift from one year to the next.
* ``student_cohort_flow`` - how many of an entry cohort have graduated, still study or are gone, year by year.
* ``higher_ed_enrollment_rate`` - higher-education students against the population aged 18 to 24.
* ``spending_and_quality`` - education spending beside the quality index of public schools.
* ``safe_student_release`` - student rows without rare combinations of personal traits.

Answers and persons are aggregated before they are compared, so a year or institution that holds a large share of
the rows costs each task one partial row per answer or person.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.datasets import higher_ed as he
from edulake.datasets import school
from edulake.functions.decode import decode
from edulake.functions.scalars import age_band, file_year, to_integer, to_real
from edulake.operators.fill import fill_sentinel
from edulake.operators.shape import unpivot_years
from edulake.plans import workbooks as wb
from edulake.plans.higher_ed import align
from edulake.plans.survey import POPULATION, survey_silver
from edulake.sources import payloads as pl
from edulake.sources.raw import read_raw

STUDYING, LOCKED, GRADUATED = "2", "3", "6"  # codes of TP_SITUACAO


def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rows of all years in the current layout, with ``ano``, the year of their file."""
    return align(read_raw(spark, data_dir, "student_records"), he.STUDENTS).withColumn("ano", file_year("source_file"))


# -- answers ------------------------------------------------------------------------------------


def drift(answers: DataFrame) -> DataFrame:
    """Compare the answers of each year with those of the year before.

    ``answers`` holds ``dataset, column_name, ano, code, rows``; a null code is an answer of its own. ``distance`` is
    half the summed difference of the answers' shares: 0 for equal shares, 1 for no common answer. Years without
    rows in the year before are left out.
    """
    column = ["dataset", "column_name"]
    totals = answers.groupBy(*column, "ano").agg(F.sum("rows").alias("total"))
    shares = answers.join(totals, [*column, "ano"]).withColumn("share", F.col("rows") / F.col("total"))
    # Each share counts in its own year and, as the older side, in the year after.
    none = F.lit(0.0)
    own = F.struct(F.col("ano").alias("year"), F.col("share").alias("now"), none.alias("before"))
    after = F.struct((F.col("ano") + 1).alias("year"), none.alias("now"), F.col("share").alias("before"))
    sides = shares.select(*column, "code", F.inline(F.array(own, after)))
    compared = sides.groupBy(*column, "year", "code").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    known = F.col("code").isNotNull()
    by_year = compared.groupBy(*column, F.col("year").alias("ano")).agg(
        (F.sum(F.abs(F.col("now") - F.col("before"))) / 2).alias("distance"),
        F.count_if(known & (F.col("before") == 0)).alias("new_codes"),
        F.count_if(known & (F.col("now") == 0)).alias("gone_codes"),
        F.max("now").alias("now"),
        F.max("before").alias("before"),
    )
    return by_year.where("now > 0 and before > 0").drop("now", "before")


def answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coded census column and year: how far its answers moved from those of the year before."""
    teachers = read_raw(spark, data_dir, "teacher_census").withColumn("ano", file_year("source_file"))
    coded = [("teachers", teachers, [*school.TEACHER_INPUT_CODEBOOKS, *school.COURSE_INPUTS])]
    for ds in (he.STUDENTS, he.FACULTY):
        aligned = align(read_raw(spark, data_dir, ds.raw_table), ds).withColumn("ano", file_year("source_file"))
        coded.append((ds.name, aligned, [he.CATEGORY_COLUMN, *ds.codebooks]))
    parts = [
        rows.select(F.lit(name).alias("dataset"), "ano", *columns)
        .unpivot(["dataset", "ano"], columns, "column_name", "code")
        .groupBy("dataset", "column_name", "ano", "code")
        .agg(F.count("*").alias("rows"))
        for name, rows, columns in coded
    ]
    return drift(reduce(DataFrame.unionByName, parts))


# -- students -----------------------------------------------------------------------------------


def student_cohort_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per institution, entry cohort and census year: students who have graduated, still study or are gone.

    A student belongs to the earliest entry year among all their rows at the institution. Once graduated, a student
    counts as such in all later years.
    """
    rows = _students(spark, data_dir)
    census_years = rows.agg(F.collect_set("ano")).scalar()
    situation, entry = F.col("TP_SITUACAO"), F.col("NU_ANO_INGRESSO")
    students = rows.where("ID_ALUNO is not null").groupBy("CO_IES", "ID_ALUNO").agg(
        F.min(F.when(entry.rlike("^[0-9]{4}$"), entry.try_cast("int"))).alias("ingresso"),
        F.min("ano").alias("first_year"),
        F.min(F.when(situation == GRADUATED, F.col("ano"))).alias("graduation"),
        F.collect_set(F.when(situation.isin(STUDYING, LOCKED), F.col("ano"))).alias("enrolled_years"),
    )
    by_year = students.withColumn("ano", F.explode(census_years)).where("ano >= first_year")
    graduated = F.coalesce(F.col("graduation") <= F.col("ano"), F.lit(False))
    flow = by_year.groupBy("CO_IES", "ingresso", "ano").agg(
        F.count("*").alias("ingressantes"),
        F.count_if(graduated).alias("formados"),
        F.count_if(~graduated & F.array_contains("enrolled_years", F.col("ano"))).alias("matriculados"),
    )
    gone = F.col("ingressantes") - F.col("formados") - F.col("matriculados")
    return flow.withColumn("sairam", gone).withColumn("desistencia", F.col("sairam") / F.col("ingressantes"))


#: Sex in the household survey -> code of TP_SEXO; None takes every student.
SEXES = {"Total": None, "Homens": "2", "Mulheres": "1"}
COLLEGE_AGE_BANDS = ("18 a 19 anos", "20 a 24 anos")
COUNTRY = "1"


def college_age_population(payloads: DataFrame) -> DataFrame:
    """People aged 18 to 24 in the country per ``ano`` and ``Sexo``; null where an age band is missing."""
    of_table = payloads.where(F.col("table_code") == POPULATION.table_code)
    people = survey_silver(pl.payload_records(of_table), pl.classified(of_table), POPULATION).where(F.col("Unidade") == COUNTRY)
    bands = [F.max(F.when(F.col("Grupo_de_Idade") == band, F.col("Valor"))) for band in COLLEGE_AGE_BANDS]
    return people.groupBy(F.year("Ano").alias("ano"), "Sexo").agg(reduce(Column.__add__, bands).alias("populacao"))


def higher_ed_enrollment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and sex: current students of any age (gross) and aged 18 to 24 (net) per 100 people aged 18 to 24."""
    studying, of_age = F.col("TP_SITUACAO") == STUDYING, to_integer("NU_IDADE").between(18, 24)
    groups = {sex: studying if code is None else studying & (F.col("TP_SEXO") == code) for sex, code in SEXES.items()}
    flags = [F.bool_or(group).alias(sex) for sex, group in groups.items()]
    flags += [F.bool_or(group & of_age).alias(f"{sex}_18_24") for sex, group in groups.items()]
    persons = _students(spark, data_dir).groupBy("ano", "ID_ALUNO").agg(*flags)
    known = F.col("ID_ALUNO").isNotNull()
    names = [name for sex in SEXES for name in (sex, f"{sex}_18_24")]
    wide = persons.groupBy("ano").agg(*(F.count_if(known & F.col(name)).alias(name) for name in names))
    per_sex = [F.struct(F.lit(sex).alias("Sexo"), F.col(sex).alias("alunos"), F.col(f"{sex}_18_24").alias("alunos_18_24")) for sex in SEXES]
    students = wide.select("ano", F.inline(F.array(*per_sex)))
    rates = students.join(college_age_population(read_raw(spark, data_dir, "survey_payloads")), ["ano", "Sexo"], "left")
    rate = lambda count: F.try_divide(100 * F.col(count), F.col("populacao"))
    return rates.withColumns({"taxa_bruta": rate("alunos"), "taxa_liquida": rate("alunos_18_24")})


#: Personal traits of the released table -> coded column; the age band is a trait too.
TRAITS = ("Sexo", "Cor_Raca", "Nacionalidade", "Grupo_de_Idade", "Tem_Deficiencia")
SUPPRESSED = "Suprimido"


def suppress_rare(rows: DataFrame, person: str, place: list[str], institution: str, traits: list[str], least: int = 5) -> DataFrame:
    """``rows`` without combinations of ``traits`` that fewer than ``least`` persons share.

    Persons are compared within equal ``place`` and ``institution`` columns, nulls being equal; null persons don't
    count, and repeated rows change nothing. The traits of a rare combination become ``SUPPRESSED``. Where fewer
    than ``least`` persons have suppressed rows in an institution, these rows lose the institution as well. Only
    rare combinations are joined back, so common ones find no partner, and adaptive execution splits them over
    tasks if they are hot.
    """
    within = [*place, institution]
    keys = [*within, *traits]
    persons = rows.groupBy(*keys, person).agg(F.lit(1).alias("seen")).drop("seen")
    rare = persons.groupBy(*keys).agg(F.count(person).alias("persons")).where(F.col("persons") < least).drop("persons")
    matching = lambda left, right, names: reduce(Column.__and__, (left[name].eqNullSafe(right[f"rare_{name}"]) for name in names))
    prefixed = lambda frame, names: frame.withColumnsRenamed({name: f"rare_{name}" for name in names})

    hidden = prefixed(rare, keys)
    hidden_persons = persons.join(hidden, matching(persons, hidden, keys), "left_semi").select(*within, person).distinct()
    few = hidden_persons.groupBy(*within).agg((F.count(person) < least).alias("few"))
    few = prefixed(few, within)
    verdicts = prefixed(rare.join(few, matching(rare, few, within)).select(*keys, "few"), keys)

    judged = rows.join(verdicts, matching(rows, verdicts, keys), "left")
    is_rare = F.col("few").isNotNull()
    changed = {name: F.when(is_rare, F.lit(SUPPRESSED)).otherwise(F.col(name)) for name in traits}
    changed[institution] = F.when(F.col("few"), None).otherwise(F.col(institution))
    return judged.withColumns(changed).select(*(name for name in rows.columns if name != person))


def safe_student_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student rows without ids, in which every shown combination of traits belongs to at least five students."""
    filled = fill_sentinel(_students(spark, data_dir))
    label = lambda name: decode(he.STUDENT_READABLE_NAMES[name], he.STUDENT_CODEBOOKS[he.STUDENT_READABLE_NAMES[name]]).alias(name)
    traits = [age_band(to_integer("NU_IDADE")).alias(name) if name == "Grupo_de_Idade" else label(name) for name in TRAITS]
    rows = filled.select("ano", "CO_IES", *traits, label("Situacao"), "ID_ALUNO")
    return suppress_rare(rows, "ID_ALUNO", ["ano"], "CO_IES", list(TRAITS))


# -- money and results --------------------------------------------------------------------------

PUBLIC_NETWORK = "Pública"
#: School level of the index -> its column in the spending workbooks.
SPENDING_OF_LEVEL = {
    "Fundamental_Anos_Iniciais": "E.F.Anos_Iniciais",
    "Fundamental_Anos_Finais": "E.F.Anos_Finais",
    "Ensino_Médio": "Ensino_Medio",
}


def spending_and_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school level and year: spending in percent of GDP, observed and projected index of public schools.

    Values are means over all workbooks; missing cells and texts that are no numbers don't count.
    """
    cells = read_raw(spark, data_dir, "sheet_cells")
    public = wb.tag_levels(wb.index_region_numbers(cells), wb.INDEX_NAMES).where(F.col("Rede") == PUBLIC_NETWORK)
    scores = unpivot_years(public, ["Nivel_Escolaridade"], list(wb.SCORE_NAMES), "measure", "score")
    score_of = lambda prefix: F.when(F.col("measure").startswith(prefix), F.col("score"))
    index = scores.select(
        "Nivel_Escolaridade", F.substring_index("measure", "_", -1).cast("int").alias("ano"), score_of("IDEB_").alias("observado"), score_of("Projecao_").alias("meta")
    )
    year = to_real("Ano")
    levels = [F.struct(F.lit(level).alias("Nivel_Escolaridade"), to_real(F.col(f"`{column}`")).alias("investimento")) for level, column in SPENDING_OF_LEVEL.items()]
    spending = wb.spending_region(cells).where(year == F.floor(year)).select(year.try_cast("int").alias("ano"), F.inline(F.array(*levels)))
    measures = ("investimento", "observado", "meta")
    both = index.unionByName(spending, allowMissingColumns=True).groupBy("Nivel_Escolaridade", "ano").agg(*(F.avg(name).alias(name) for name in measures))
    return both.where(F.coalesce(*measures).isNotNull())


def enrollment_rate_reference() -> str:
    """Plain SQL for ``higher_ed_enrollment_rate`` over the raw tables."""
    from edulake.sql import reference_sql

    return reference_sql("plans", "higher_ed_enrollment_rate", table_code=POPULATION.table_code)
