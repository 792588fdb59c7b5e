"""Queries over layer storage, the catalog and the landing-archive listing.

* ``layer_round_trip`` - a raw table written to a layer path and read back unchanged.
* ``append_layer_batches`` - faculty rows appended batch by batch; a batch written
  again replaces itself.
* ``publish_course_codes`` / ``publish_students_partitioned`` - catalog tables read back by name.
* ``latest_landing`` / ``filter_members`` - the member listing of landed archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.datasets import higher_ed as he
from edulake.lake import BRONZE, default_lake
from edulake.sinks.layers import append_layer, overwrite_layer, publish_table, read_layer, read_published
from edulake.sources.raw import read_raw

BATCH_COLUMN = "NU_ANO_CENSO"


def layer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """survey_payloads written to ``bronze/survey_payloads`` (replacing it) and read back by path."""
    lake = default_lake(spark)
    overwrite_layer(read_raw(spark, data_dir, "survey_payloads"), lake, BRONZE, "survey_payloads")
    return read_layer(spark, lake, BRONZE, "survey_payloads")


def append_faculty_batches(spark: SparkSession, data_dir: str, rewrite: str = "2018") -> DataFrame:
    """faculty_records appended one census year at a time, then the ``rewrite`` year written again.

    The batches are the census years present; the table is partitioned by year, and
    each append replaces only its own year, so the rewritten year is not doubled.
    """
    lake = default_lake(spark)
    raw = read_raw(spark, data_dir, "faculty_records")
    years = sorted(r[0] for r in raw.select(BATCH_COLUMN).distinct().collect())
    name = "faculty_batches"
    for i, year in enumerate(years):
        batch = raw.filter(F.col(BATCH_COLUMN) == year)
        if i == 0:
            overwrite_layer(batch, lake, BRONZE, name, partition_by=[BATCH_COLUMN])
        else:
            append_layer(batch, lake, BRONZE, name, batch_col=BATCH_COLUMN)
    if rewrite in years:
        append_layer(raw.filter(F.col(BATCH_COLUMN) == rewrite), lake, BRONZE, name, batch_col=BATCH_COLUMN)
    return read_layer(spark, lake, BRONZE, name).select(*raw.columns)


def publish_course_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The course codebook published as ``course_codes_published`` and read back by name."""
    lake = default_lake(spark)
    publish_table(read_raw(spark, data_dir, "course_codes"), lake, "course_codes_published")
    return read_published(spark, lake, "course_codes_published", ["code", "label"])


def publish_students_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student gold table, published partitioned by year, read back by name in published order."""
    from edulake.plans.higher_ed import run_higher_ed

    run_higher_ed(spark, data_dir, he.STUDENTS)
    return read_published(spark, default_lake(spark), he.STUDENTS.gold_name, he.STUDENTS.published_columns)


LANDING_COLUMNS = ("member_id", "archive_path", "member_path", "parent_member", "depth", "is_dir", "size_bytes", "landed_at")


def latest_landing_rows(listing: DataFrame) -> DataFrame:
    """Rows of each archive's most recent landing (greatest ``landed_at``).

    The latest time per archive is one aggregation (partial on every task); the rows
    are then kept with a semi-join, which runtime statistics turn into a broadcast when
    the per-archive table is small.
    """
    latest = listing.groupBy("archive_path").agg(F.max("landed_at").alias("landed_at"))
    return listing.join(latest, ["archive_path", "landed_at"], "left_semi")


def latest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each landed archive, the member listing of its most recent landing only."""
    return latest_landing_rows(read_raw(spark, data_dir, "landing_files")).select(*LANDING_COLUMNS)


def data_members(listing: DataFrame, suffix: str = ".CSV") -> DataFrame:
    """Members that are files whose path ends with ``suffix`` exactly (case-sensitive)."""
    return listing.filter(~F.col("is_dir") & F.col("member_path").endswith(suffix))


def filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delimited-data members of every landing; directories and other files are skipped."""
    members = data_members(read_raw(spark, data_dir, "landing_files"))
    return members.select("member_id", "archive_path", "member_path", "parent_member", "depth")
