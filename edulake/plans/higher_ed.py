"""Higher-education census: three yearly releases to one aligned, decoded table.

One job serves students and faculty; ``datasets.higher_ed`` holds what differs.

Layers written (``<ds>`` is ``students`` or ``faculty``):

* ``bronze/<ds>_raw`` - rows as read, partitioned by vintage (the year of the file);
* ``bronze/<ds>_aligned`` - each vintage conformed to the current layout, partitioned by vintage;
* ``checks/<job>_null_profile`` - nulls per column before and after the ``'x'`` fill;
* gold ``CensoSuperiorAlunos`` (partitioned by ``Ano``) or ``CensoSuperiorDocentes``;
* ``checks/<job>_row_counts`` - input rows and rows after decoding, which must match.

The vintage always comes from the source file, never from which columns are filled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.datasets import higher_ed as he
from edulake.functions.decode import decode, decode_by_vintage
from edulake.functions.scalars import age_band, file_year, to_integer, year_to_date
from edulake.lake import BRONZE, CHECKS, default_lake
from edulake.operators.fill import SENTINEL, fill_sentinel
from edulake.operators.quality import DataCheckError
from edulake.operators.shape import align_schema, copy_columns
from edulake.plans.job import JobContext, JobSpec, run_job
from edulake.sources.raw import read_raw


def align(df: DataFrame, ds: he.HigherEdDataset) -> DataFrame:
    """Rows of every vintage in the current layout, keeping ``source_file`` first."""
    return align_schema(df, file_year("source_file"), ds.renames, ["source_file", *ds.layout])


def category(vintage: Column) -> Column:
    """Administrative category decoded by the codebook of the row's vintage."""
    return decode_by_vintage(he.CATEGORY_COLUMN, vintage, he.CATEGORY_CODEBOOKS, he.CATEGORY_DEFAULT)


def decoded(aligned: DataFrame, ds: he.HigherEdDataset) -> DataFrame:
    """Fill every null string with ``'x'``, then decode and type the published columns.

    The age is a column of its own first, so that its text is read once, not again for every age band.
    """
    filled = fill_sentinel(aligned.select("source_file", *ds.layout)).withColumn("__age", to_integer("NU_IDADE"))
    vintage = file_year("source_file")
    age = F.col("__age")
    exprs = []
    for out, src in ds.outputs:
        if src == "@year":
            expr = year_to_date("NU_ANO_CENSO")
        elif src == "@age":
            expr = age
        elif src == "@band":
            expr = age_band(age)
        elif src == he.CATEGORY_COLUMN:
            expr = category(vintage)
        else:
            expr = decode(src, ds.codebooks[src])
        exprs.append(expr.alias(out))
    return filled.select(*exprs)


def null_profile_around_fill(aligned: DataFrame, ds: he.HigherEdDataset) -> DataFrame:
    """Nulls per column before and after the sentinel fill, from one pass."""
    cols = ["source_file", *ds.layout]
    strings = {f.name for f in aligned.schema.fields if f.dataType.simpleString() == "string"}
    aggs = []
    for c in cols:
        before = F.count_if(F.col(c).isNull())
        after = F.count_if(F.coalesce(F.col(c), F.lit(SENTINEL)).isNull()) if c in strings else before
        aggs += [before.alias(f"b_{c}"), after.alias(f"a_{c}")]
    wide = aligned.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"b_{c}").alias("before_fill"), F.col(f"a_{c}").alias("after_fill")) for c in cols]
    return wide.select(F.inline(F.array(*pairs)))


def higher_ed_body(ds: he.HigherEdDataset):
    def body(ctx: JobContext, inputs: Mapping[str, DataFrame]) -> DataFrame:
        raw = inputs[ds.raw_table].withColumn("vintage", file_year("source_file"))
        bronze = ctx.write_layer(raw, BRONZE, f"{ds.name}_raw", partition_by=["vintage"])
        aligned = align(bronze, ds).withColumn("vintage", file_year("source_file"))
        aligned = ctx.write_layer(aligned, BRONZE, f"{ds.name}_aligned", partition_by=["vintage"])

        profile = ctx.write_layer(null_profile_around_fill(aligned, ds), CHECKS, f"{ds.job}_null_profile")
        strings = [f.name for f in aligned.schema.fields if f.dataType.simpleString() == "string"]
        left = profile.filter(F.col("column_name").isin(strings) & (F.col("after_fill") > 0)).collect()
        if left:
            raise DataCheckError(f"string columns still null after filling: {[r.column_name for r in left]}")

        gold = ctx.publish(decoded(aligned, ds), ds.gold_name, partition_by=list(ds.partition_by) or None)
        # Both counts come from Parquet footers (no column is read).
        before, after = inputs[ds.raw_table].count(), gold.count()
        spark = ctx.spark
        counts = spark.createDataFrame([(before, after, before == after)], "before_decoding long, after_decoding long, ok boolean")
        ctx.write_layer(counts, CHECKS, f"{ds.job}_row_counts")
        if before != after:
            raise DataCheckError(f"{ds.job}: {before} rows before decoding, {after} after")
        return gold.select(*ds.published_columns)

    return body


def higher_ed_job(ds: he.HigherEdDataset) -> JobSpec:
    return JobSpec(ds.job, (ds.raw_table,), higher_ed_body(ds), ds.gold_name)


def run_higher_ed(spark: SparkSession, data_dir: str, ds: he.HigherEdDataset) -> DataFrame:
    lake = default_lake(spark)
    gold, _ = run_job(spark, higher_ed_job(ds), {ds.raw_table: read_raw(spark, data_dir, ds.raw_table)}, lake)
    return gold


def higher_ed_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three yearly enrollment files as one aligned, decoded student table, partitioned by year."""
    return run_higher_ed(spark, data_dir, he.STUDENTS)


def higher_ed_faculty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three yearly faculty files as one aligned, decoded faculty table."""
    return run_higher_ed(spark, data_dir, he.FACULTY)


# -- single-step queries ----------------------------------------------------------------------


def align_student_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rows of the 2017 layout conformed to the current layout, per vintage."""
    return align(read_raw(spark, data_dir, "student_records"), he.STUDENTS)


def fill_student_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rows with null in every text column replaced by ``'x'``."""
    return fill_sentinel(read_raw(spark, data_dir, "student_records"))


def decode_student_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Administrative category of each enrollment, decoded with its release's codebook."""
    raw = read_raw(spark, data_dir, "student_records")
    return raw.select("source_file", "CO_IES", category(file_year("source_file")).alias("Categoria_Administrativa"))


def readable_student_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment rows with copies of their coded columns under readable names beside the originals."""
    return copy_columns(read_raw(spark, data_dir, "student_records"), he.STUDENT_READABLE_NAMES)


def decode_faculty_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faculty coded answers as labels (no sentinel: null stays null)."""
    raw = read_raw(spark, data_dir, "faculty_records")
    outputs = {
        "Organizacao_Academica": "TP_ORGANIZACAO_ACADEMICA",
        "Situacao": "TP_SITUACAO",
        "Escolaridade": "TP_ESCOLARIDADE",
        "Regime_Trabalho": "TP_REGIME_TRABALHO",
        "Cor_Raca": "TP_COR_RACA",
        "Sexo": "TP_SEXO",
        "Nacionalidade": "TP_NACIONALIDADE",
    }
    return raw.select("CO_DOCENTE_IES", *[decode(src, he.FACULTY_CODEBOOKS[src]).alias(out) for out, src in outputs.items()])
