"""The streaming jobs run over a folder of raw tables until all present input is processed.

Each function streams one raw table from ``data_dir`` (every Parquet file whose name
matches the table), runs its job with ``availableNow`` so that it stops when the input
present at start is done, and returns the resulting table. Checkpoints go below the
session's shared checkpoint folder; outputs go to ``lake``, or to a fresh one per call, in its table format.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from edulake.lake import BRONZE, GOLD, QUARANTINE, SILVER, Lake, checkpoint_root, scratch_lake
from edulake.sinks.layers import read_path
from edulake.sources.raw import raw_path
from edulake.streaming import ingest


def _stream(spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw table as a stream: its folder of part files, or the single file by name."""
    path = raw_path(data_dir, table)
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return ingest.stream_folder(spark, path, "*.parquet", schema, files_per_batch)
    return ingest.stream_folder(spark, data_dir, f"{table}*.parquet", schema, files_per_batch)


def _places(spark: SparkSession, name: str, lake: Lake | None) -> tuple[Lake, str]:
    lake = lake or scratch_lake(spark, name)
    return lake, f"{checkpoint_root(spark)}/edulake/{name}-{uuid.uuid4().hex[:12]}"


def teacher_stream_bronze(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Census teacher rows appended to bronze as they arrive, each exactly once."""
    lake, ckpt = _places(spark, "teacher_stream", lake)
    stream, path = _stream(spark, data_dir, "teacher_census"), lake.path(BRONZE, "teacher_stream")
    ingest.run_to_end(ingest.teacher_bronze_stream(stream, path, ckpt, fmt=lake.fmt))
    return spark.read.format(lake.fmt).load(path).select(*stream.columns, "regiao", "ano_arquivo")


def landing_stream_ingest(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Registry of each archive's latest landed contents, kept current as listings arrive."""
    lake, ckpt = _places(spark, "landing_stream", lake)
    path = lake.path(SILVER, "landing_registry")
    ingest.run_to_end(ingest.landing_registry_stream(_stream(spark, data_dir, "landing_files"), path, ckpt, fmt=lake.fmt))
    return ingest.landing_registry(spark, path, lake.fmt).read().select(*ingest.LANDING_COLUMNS)


def payload_stream_ingest(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Records of the latest usable response per request address, kept current as fetches arrive."""
    lake, ckpt = _places(spark, "payload_stream", lake)
    stream, path = _stream(spark, data_dir, "survey_payloads"), lake.path(SILVER, "payload_records")
    ingest.run_to_end(ingest.payload_records_stream(stream, path, lake.path(QUARANTINE, "payload_stream"), ckpt, fmt=lake.fmt))
    return ingest.payload_records_table(spark, path, lake.fmt).read().filter("record_no is not null").select(*ingest.PAYLOAD_COLUMNS)


def fetch_health_windows(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """API fetches per hour and response status."""
    lake, ckpt = _places(spark, "fetch_health", lake)
    path = lake.path(GOLD, "fetch_health")
    ingest.run_to_end(ingest.fetch_health_stream(_stream(spark, data_dir, "survey_payloads"), path, ckpt, fmt=lake.fmt))
    return read_path(spark, path, lake.fmt)
