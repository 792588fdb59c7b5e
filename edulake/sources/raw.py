"""Raw input tables, as they arrive, stored as Parquet under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "teacher_census",
    "student_records",
    "faculty_records",
    "course_codes",
    "sheet_cells",
    "survey_payloads",
    "landing_files",
)


def raw_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan raw table ``name`` from ``data_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(raw_path(data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_raw(spark, data_dir, n) for n in names}
