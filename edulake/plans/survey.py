"""Household-survey tables from statistical-API responses (one job, four configurations).

For one table code the job writes:

* ``bronze/survey_<code>_records`` - every record of every accepted response, all fetches;
* ``bronze/survey_<code>_responses`` - every response without its body, and why it was rejected, if it was;
* ``quarantine/survey_<code>_payloads`` - rejected responses with the reason;
* ``silver/survey_<code>`` - the records of each url's latest accepted fetch, typed:
  ``Ano`` (1 January of the year), ``Unidade`` (territorial unit code), two dimensions
  and ``Valor``; records whose value does not convert are dropped;
* the gold table, published under its reporting name.

The four configurations differ only in table code, dimension fields, value type and
sort keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.functions import codebooks
from edulake.functions.decode import decode_strict
from edulake.functions.scalars import scale_units, to_real, year_to_date
from edulake.lake import BRONZE, QUARANTINE, SILVER, default_lake
from edulake.operators.shape import drop_missing, sort_rows
from edulake.plans.job import JobContext, JobSpec, run_job
from edulake.sinks.layers import overwrite_layer, read_path
from edulake.sources import payloads as pl
from edulake.sources.raw import read_raw


@dataclass(frozen=True)
class SurveyTable:
    job: str
    table_code: int
    gold_name: str
    dims: tuple[tuple[str, str], ...]  # (output column, record field), in output order
    value: str  # "thousands" (integer x 1000, 64-bit) or "real" (double)
    sort: tuple[str, ...]  # silver columns to sort the published rows by
    strict_attendance: bool = False

    @property
    def columns(self) -> list[str]:
        return ["Ano", "Unidade", *[d for d, _ in self.dims], "Valor"]


POPULATION = SurveyTable(
    "survey_population", 6407, "Populacao", (("Grupo_de_Idade", "D5N"), ("Sexo", "D4N")), "thousands",
    ("Ano", "Grupo_de_Idade", "Sexo"),
)
ILLITERACY = SurveyTable(
    "survey_illiteracy", 7113, "Analfabetismo", (("Grupo_de_Idade", "D5N"), ("Sexo", "D4N")), "real",
    ("Ano", "Grupo_de_Idade", "Sexo"),
)
YEARS_OF_STUDY = SurveyTable(
    "survey_years_of_study", 7127, "Anos_Estudo", (("Cor_raca", "D4N"), ("Grupo_de_Idade", "D5N")), "real",
    ("Ano", "Grupo_de_Idade", "Cor_raca"),
)
EARLY_ATTENDANCE = SurveyTable(
    "survey_early_attendance", 7140, "Criancas_0_a_5",
    (("Grupo_de_Idade", "D4N"), ("Frequenta_Escola_Creche", "D5N")), "thousands",
    ("Ano", "Grupo_de_Idade", "D5N"), strict_attendance=True,
)
SURVEY_TABLES = (POPULATION, ILLITERACY, YEARS_OF_STUDY, EARLY_ATTENDANCE)


def survey_silver(records: DataFrame, responses: DataFrame, spec: SurveyTable) -> DataFrame:
    """Typed rows from the latest fetch of each url; raw ``D5N`` is kept for ordering."""
    latest = pl.latest_records(records, responses)
    value = scale_units("V") if spec.value == "thousands" else to_real("V")
    dims = {}
    for out, src in spec.dims:
        dims[out] = decode_strict(F.col(src), codebooks.SURVEY_ATTENDANCE) if (spec.strict_attendance and src == "D5N") else F.col(src)
    typed = latest.select(
        year_to_date("D3N").alias("Ano"),
        F.col("D1C").alias("Unidade"),
        *[expr.alias(name) for name, expr in dims.items()],
        value.alias("Valor"),
        F.col("D5N").alias("D5N_raw") if spec.strict_attendance else F.lit(None).cast("string").alias("D5N_raw"),
    )
    return drop_missing(typed, "Valor")


def survey_body(spec: SurveyTable):
    def body(ctx: JobContext, inputs: Mapping[str, DataFrame]) -> DataFrame:
        payloads = inputs["survey_payloads"].filter(F.col("table_code") == spec.table_code)
        responses = ctx.write_layer(pl.classified(payloads), BRONZE, f"survey_{spec.table_code}_responses")
        records = ctx.write_layer(pl.payload_records(payloads), BRONZE, f"survey_{spec.table_code}_records")
        rejected = responses.filter("reason is not null").select("request_id", "url", "http_status", "reason")
        ctx.write_layer(rejected, QUARANTINE, f"survey_{spec.table_code}_payloads")
        silver = ctx.write_layer(survey_silver(records, responses, spec), SILVER, f"survey_{spec.table_code}")
        return ctx.publish(silver.select(*spec.columns), spec.gold_name)

    return body


def survey_job(spec: SurveyTable) -> JobSpec:
    return JobSpec(spec.job, ("survey_payloads",), survey_body(spec), spec.gold_name)


def run_survey(spark: SparkSession, data_dir: str, spec: SurveyTable) -> DataFrame:
    """Run the job; the published rows in the table's order (the attendance table sorts by raw answer).

    The other columns come last in the order, so that equal keys spread over several tasks.
    """
    _, ctx = run_job(spark, survey_job(spec), {"survey_payloads": read_raw(spark, data_dir, "survey_payloads")}, default_lake(spark))
    silver = read_path(spark, ctx.path_of(f"{SILVER}/survey_{spec.table_code}"), ctx.lake.fmt)
    keys = ["D5N_raw" if k == "D5N" else k for k in spec.sort]
    return sort_rows(silver, [*keys, *(c for c in spec.columns if c not in keys)]).select(*spec.columns)


def survey_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """People by year, territorial unit, age band and sex (published as ``Populacao``)."""
    return run_survey(spark, data_dir, POPULATION)


def survey_illiteracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Illiteracy rate by year, territorial unit, age band and sex (``Analfabetismo``)."""
    return run_survey(spark, data_dir, ILLITERACY)


def survey_years_of_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean years of study by year, unit, colour or race and age band (``Anos_Estudo``)."""
    return run_survey(spark, data_dir, YEARS_OF_STUDY)


def survey_early_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children aged 0-5 by year, unit, age band and school or daycare attendance (``Criancas_0_a_5``)."""
    return run_survey(spark, data_dir, EARLY_ATTENDANCE)


# -- the payload-level queries -------------------------------------------------------------


def survey_records_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every accepted statistical-API response, all fetches kept."""
    lake = default_lake(spark)
    records = pl.payload_records(read_raw(spark, data_dir, "survey_payloads"))
    return read_path(spark, overwrite_layer(records, lake, BRONZE, "survey_records"), lake.fmt)


def survey_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that cannot be used, with the reason: status, empty or unparsable."""
    lake = default_lake(spark)
    rejected = pl.quarantine(read_raw(spark, data_dir, "survey_payloads"))
    return read_path(spark, overwrite_layer(rejected, lake, QUARANTINE, "survey_payloads"), lake.fmt)


def survey_latest_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request address: fetch counts and the latest usable response."""
    return pl.latest_by_url(read_raw(spark, data_dir, "survey_payloads"))


def reference_query(spec: SurveyTable) -> str:
    """Plain SQL for the gold rows of ``spec`` over the raw ``survey_payloads`` view."""
    from edulake.sql import reference_sql

    return reference_sql("plans", spec.job, table_code=spec.table_code)
