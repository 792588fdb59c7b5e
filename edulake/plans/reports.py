"""Data-quality and dashboard reports over the raw census tables.

Every report aggregates before it shuffles: codes and texts are counted per group on
each task first (partial aggregation), so a hot key - one municipality or institution
holding a large share of all rows - costs one partial row per task, not its rows.
Distinct counts use Spark's distinct-aggregate rewrite, which shuffles on the key and
the counted value together, so a hot key's distinct values spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake.datasets import higher_ed as he
from edulake.datasets import school
from edulake.functions import codebooks as cb
from edulake.functions.decode import decode, known_codes
from edulake.functions.scalars import file_region, file_year, to_integer
from edulake.operators.fill import SENTINEL
from edulake.operators.quality import row_hashes
from edulake.plans.higher_ed import align
from edulake.sources.raw import read_raw

DATASET_TABLES = {"teachers": "teacher_census", "students": "student_records", "faculty": "faculty_records"}
OLD, LATER = "2017", "later"


def _unpivot_texts(df: DataFrame, ids: list[str], columns: list[str], name: str = "column_name", value: str = "code") -> DataFrame:
    return df.unpivot(ids, columns, name, value)


# -- codebook coverage ------------------------------------------------------------------------


def _known_codes(spark: SparkSession, course_codes: DataFrame) -> DataFrame:
    """Every labelled code as ``(dataset, column_name, vintage_key, code)``."""
    rows = []
    for col, book in school.TEACHER_INPUT_CODEBOOKS.items():
        rows += [("teachers", col, "", code) for code in book]
    for ds in (he.STUDENTS, he.FACULTY):
        for col, book in ds.codebooks.items():
            rows += [(ds.name, col, "", code) for code in book]
        rows += [(ds.name, he.CATEGORY_COLUMN, OLD, code) for code in he.CATEGORY_CODEBOOKS[cb.CATEGORY_OLD_VINTAGE]]
        rows += [(ds.name, he.CATEGORY_COLUMN, LATER, code) for code in he.CATEGORY_DEFAULT]
    literal = spark.createDataFrame(rows, "dataset string, column_name string, vintage_key string, code string")
    book = known_codes(course_codes)
    courses = book.select(
        F.lit("teachers").alias("dataset"),
        F.explode(F.array(*[F.lit(c) for c in school.COURSE_INPUTS])).alias("column_name"),
        F.lit("").alias("vintage_key"),
        "code",
    )
    return literal.unionByName(courses)


def _coded_values(df: DataFrame, dataset: str, columns: list[str], vintage: Column | None) -> DataFrame:
    """Counts of ``(column_name, vintage_key, code)`` over the coded columns, pre-aggregated."""
    key = F.when(vintage == cb.CATEGORY_OLD_VINTAGE, F.lit(OLD)).otherwise(F.lit(LATER)) if vintage is not None else F.lit("")
    base = df.select(F.lit(dataset).alias("dataset"), key.alias("__vkey"), *columns)
    long = _unpivot_texts(base, ["dataset", "__vkey"], columns).filter(F.col("code").isNotNull())
    vkey = F.when(F.col("column_name") == he.CATEGORY_COLUMN, F.col("__vkey")).otherwise(F.lit(""))
    return long.groupBy("dataset", "column_name", vkey.alias("vintage_key"), "code").agg(F.count(F.lit(1)).alias("rows"))


def codebook_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded answers that no codebook labels, per dataset, column and code, with row counts."""
    teachers = read_raw(spark, data_dir, "teacher_census")
    teacher_cols = [*school.TEACHER_INPUT_CODEBOOKS, *school.COURSE_INPUTS]
    parts = [_coded_values(teachers, "teachers", teacher_cols, None)]
    for ds in (he.STUDENTS, he.FACULTY):
        aligned = align(read_raw(spark, data_dir, ds.raw_table), ds)
        cols = [he.CATEGORY_COLUMN, *ds.codebooks]
        parts.append(_coded_values(aligned, ds.name, cols, file_year("source_file")))
    counted = parts[0].unionByName(parts[1]).unionByName(parts[2])
    known = _known_codes(spark, read_raw(spark, data_dir, "course_codes"))
    unknown = counted.join(known, ["dataset", "column_name", "vintage_key", "code"], "left_anti")
    return unknown.groupBy("dataset", "column_name", "code").agg(F.sum("rows").cast("long").alias("rows"))


def course_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course codes in teacher rows missing from the course codebook, with the likely intended code."""
    teachers = read_raw(spark, data_dir, "teacher_census").select("ID_DOCENTE", *school.COURSE_INPUTS)
    long = _unpivot_texts(teachers, ["ID_DOCENTE"], list(school.COURSE_INPUTS)).filter(F.col("code").isNotNull())
    book = known_codes(read_raw(spark, data_dir, "course_codes"))
    unknown = long.join(book.select("code"), "code", "left_anti")
    counted = unknown.groupBy("column_name", "code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ID_DOCENTE").alias("teachers")
    )
    cleaned = F.upper(F.regexp_replace(F.col("code"), r"^\s+|\s+$", ""))
    near = book.select(F.col("code").alias("near_code"))
    return counted.join(near, cleaned == F.col("near_code"), "left").select("column_name", "code", "rows", "teachers", "near_code")


# -- text quality -----------------------------------------------------------------------------


def age_junk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age texts that give no 32-bit integer, per dataset, file and column, with row counts."""
    specs = {"teachers": ["NU_IDADE_REFERENCIA", "NU_IDADE"], "students": ["NU_IDADE"], "faculty": ["NU_IDADE"]}
    parts = []
    for dataset, cols in specs.items():
        df = read_raw(spark, data_dir, DATASET_TABLES[dataset]).select(F.lit(dataset).alias("dataset"), "source_file", *cols)
        long = df.unpivot(["dataset", "source_file"], cols, "column_name", "raw")
        parts.append(long.filter(F.col("raw").isNotNull() & to_integer("raw").isNull()))
    junk = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return junk.groupBy("dataset", "source_file", "column_name", "raw").agg(F.count(F.lit(1)).alias("rows"))


def vintage_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yearly file and column, how many rows fill it: layout changes between releases show."""
    parts = []
    for dataset in ("students", "faculty"):
        df = read_raw(spark, data_dir, DATASET_TABLES[dataset])
        cols = [c for c in df.columns if c != "source_file"]
        wide = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("__total"), *[F.count(F.col(c)).alias(c) for c in cols])
        long = wide.unpivot(["source_file", "__total"], cols, "column_name", "filled")
        parts.append(long.select(F.lit(dataset).alias("dataset"), "source_file", "column_name", "filled", F.col("__total").alias("total")))
    return parts[0].unionByName(parts[1])


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated records per census file; the tables themselves are left as they are."""
    parts = []
    for dataset, table in DATASET_TABLES.items():
        df = read_raw(spark, data_dir, table)
        # Rows are told apart by 128 bits of hash, so only these and the file name are shuffled.
        one, two = row_hashes(df.columns)
        per_row = df.select("source_file", one.alias("__one"), two.alias("__two")).groupBy("source_file", "__one", "__two").agg(F.count(F.lit(1)).alias("__n"))
        per_file = per_row.groupBy("source_file").agg(F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per_file.select(F.lit(dataset).alias("dataset"), "source_file", "rows", "distinct_rows",
                                     (F.col("rows") - F.col("distinct_rows")).alias("repeated")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- dashboard counts -------------------------------------------------------------------------


def teachers_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teacher rows, teachers and schools per municipality and census year."""
    df = read_raw(spark, data_dir, "teacher_census")
    return df.groupBy("CO_MUNICIPIO", "NU_ANO_CENSO").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ID_DOCENTE").alias("teachers"),
        F.count_distinct("CO_ENTIDADE").alias("schools"),
    )


def teacher_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teacher rows and teachers by census year, region, sex, colour or race and schooling."""
    df = read_raw(spark, data_dir, "teacher_census")
    keyed = df.select(
        file_year("source_file").alias("ano"),
        file_region("source_file").alias("regiao"),
        decode("TP_SEXO", cb.SCHOOL_SEXO).alias("Sexo"),
        decode("TP_COR_RACA", cb.SCHOOL_COR_RACA).alias("Cor_Raca"),
        decode("TP_ESCOLARIDADE", cb.SCHOOL_ESCOLARIDADE).alias("Escolaridade"),
        "ID_DOCENTE",
    )
    return keyed.groupBy("ano", "regiao", "Sexo", "Cor_Raca", "Escolaridade").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct("ID_DOCENTE").alias("docentes")
    )


def _person_id(vintage: Column, old: str, current: str) -> Column:
    return F.when(vintage == cb.CATEGORY_OLD_VINTAGE, F.col(old)).otherwise(F.col(current))


def student_status_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments and students per census year, institution and decoded enrollment status."""
    df = read_raw(spark, data_dir, "student_records")
    vintage = file_year("source_file")
    keyed = df.select(
        vintage.alias("ano"),
        "CO_IES",
        decode(F.coalesce(F.col("TP_SITUACAO"), F.lit(SENTINEL)), cb.STUDENT_SITUACAO).alias("Situacao"),
        _person_id(vintage, "CO_ALUNO", "ID_ALUNO").alias("__id"),
    )
    return keyed.groupBy("ano", "CO_IES", "Situacao").agg(F.count(F.lit(1)).alias("matriculas"), F.count_distinct("__id").alias("alunos"))


def faculty_degree_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of faculty posts by highest degree within each census year and administrative category."""
    from pyspark.sql import Window

    from edulake.plans.higher_ed import category

    df = read_raw(spark, data_dir, "faculty_records").na.fill(SENTINEL, subset=[he.CATEGORY_COLUMN, "TP_ESCOLARIDADE"])
    vintage = file_year("source_file")
    keyed = df.select(
        vintage.alias("ano"),
        category(vintage).alias("Categoria_Administrativa"),
        decode("TP_ESCOLARIDADE", cb.FACULTY_ESCOLARIDADE).alias("Escolaridade"),
        _person_id(vintage, "CO_DOCENTE", "ID_DOCENTE").alias("__id"),
    )
    counts = keyed.groupBy("ano", "Categoria_Administrativa", "Escolaridade").agg(
        F.count(F.lit(1)).alias("postos"), F.count_distinct("__id").alias("pessoas")
    )
    group = Window.partitionBy("ano", "Categoria_Administrativa")
    return counts.withColumn("share", F.col("postos") / F.sum("postos").over(group))


# -- estimates --------------------------------------------------------------------------------

# log2 of the register count of the HLL sketches (DataSketches): relative error about
# 0.8% at large counts; small sets are kept as exact coupon lists, so they are counted
# (almost) exactly. Each sketch stays below 16 KB however many rows feed it.
HLL_LG_K = 14
# Accuracy parameter of the quantile sketch: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(c: Column) -> Column:
    """Estimated number of distinct non-null values of ``c``, as a double, from an HLL sketch."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K)), F.lit(0)).cast("double")


def approx_distinct_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct teachers per census year and region, from a mergeable sketch."""
    df = read_raw(spark, data_dir, "teacher_census")
    return df.groupBy(file_year("source_file").alias("ano"), file_region("source_file").alias("regiao")).agg(
        distinct_estimate(F.col("ID_DOCENTE")).alias("docentes_aprox")
    )


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students per census year and institution, from a mergeable sketch."""
    df = read_raw(spark, data_dir, "student_records")
    vintage = file_year("source_file")
    return df.groupBy(vintage.alias("ano"), "CO_IES").agg(
        distinct_estimate(_person_id(vintage, "CO_ALUNO", "ID_ALUNO")).alias("alunos_aprox")
    )


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated age quartiles per dataset and census year (rank error within 1/10,000 of n)."""
    from edulake.functions.scalars import to_integer

    parts = []
    for dataset, table in DATASET_TABLES.items():
        df = read_raw(spark, data_dir, table)
        parts.append(df.select(F.lit(dataset).alias("dataset"), file_year("source_file").alias("ano"), to_integer("NU_IDADE").alias("age")))
    ages = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = ages.groupBy("dataset", "ano").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("dataset", "ano", "n", *[F.col("q")[i].cast(T.IntegerType()).alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def teacher_count_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teacher rows and teachers per declared course, census year and region.

    Each of the three course columns counts; courses are decoded with the course
    codebook (broadcast after its size check), so two codes sharing one name count
    together, and codes the codebook lacks stay as written. Empty course slots are
    left out.
    """
    from edulake.functions.decode import decode_from_table

    df = read_raw(spark, data_dir, "teacher_census").select(
        file_year("source_file").alias("ano"), file_region("source_file").alias("regiao"), "ID_DOCENTE", *school.COURSE_INPUTS
    )
    long = df.unpivot(["ano", "regiao", "ID_DOCENTE"], list(school.COURSE_INPUTS), "slot", "Curso").filter(F.col("Curso").isNotNull())
    named = decode_from_table(long, ["Curso"], read_raw(spark, data_dir, "course_codes"))
    return named.groupBy("ano", "regiao", "Curso").agg(F.count(F.lit(1)).alias("linhas"), F.count_distinct("ID_DOCENTE").alias("docentes"))


def teacher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teachers by the number of distinct classes they teach, per census year.

    Two aggregations: distinct classes per (year, teacher) - spread by class, so a
    teacher with very many rows does not load one task - then teachers per (year,
    number of classes).
    """
    df = read_raw(spark, data_dir, "teacher_census")
    per_teacher = df.groupBy("NU_ANO_CENSO", "ID_DOCENTE").agg(F.count_distinct("ID_TURMA").alias("turmas"))
    return per_teacher.groupBy(F.col("NU_ANO_CENSO").alias("ano"), "turmas").agg(F.count(F.lit(1)).alias("docentes"))


def student_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments per census year, sex and age band, decoded as in the student table.

    Sex is decoded with the higher-education codebook (null reads 'Não consta'); the
    band uses the published labels, and a missing or unreadable age forms its own
    (null) band.
    """
    from edulake.functions.scalars import age_band, to_integer

    df = read_raw(spark, data_dir, "student_records")
    keyed = df.select(
        file_year("source_file").alias("ano"),
        decode(F.coalesce(F.col("TP_SEXO"), F.lit(SENTINEL)), cb.HIGHER_SEXO).alias("Sexo"),
        age_band(to_integer("NU_IDADE")).alias("Grupo_de_Idade"),
    )
    return keyed.groupBy("ano", "Sexo", "Grupo_de_Idade").agg(F.count(F.lit(1)).alias("matriculas"))
