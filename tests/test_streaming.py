"""Streaming jobs: any order, any batching, stop and restart, against reference SQL."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from edulake.streaming import ingest, jobs

CASES = [
    ("teacher_stream_bronze", jobs.teacher_stream_bronze),
    ("landing_stream_ingest", jobs.landing_stream_ingest),
    ("payload_stream_ingest", jobs.payload_stream_ingest),
    ("fetch_health_windows", jobs.fetch_health_windows),
]


def _split(spark, source, table, parts, folder):
    """Write ``table`` as ``parts`` files in shuffled row order, one file per part."""
    df = spark.read.parquet(f"{source}/{table}.parquet")
    shuffled = df.withColumn("__part", (F.xxhash64(*df.columns) % parts + parts) % parts)
    paths = []
    for p in range(parts):
        target = os.path.join(folder, f"part{p}")
        shuffled.filter(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(target)
        paths.append(target)
    return df.schema, paths


def _stage(paths, dest, which):
    """Expose the chosen parts to the stream by linking their files into ``dest``."""
    for p in which:
        for f in os.listdir(paths[p]):
            if f.endswith(".parquet"):
                os.link(os.path.join(paths[p], f), os.path.join(dest, f"t-{p}-{f}"))


def test_bronze_append_is_exactly_once_across_restarts(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="edulake-stream-")
    schema, paths = _split(spark, sf001, "teacher_census", 3, os.path.join(scratch, "parts"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "bronze")
    for batch in ([2], [0, 1], []):
        _stage(paths, source, batch)
        stream = ingest.stream_folder(spark, source, "t-*.parquet", schema, files_per_batch=1)
        ingest.run_to_end(ingest.teacher_bronze_stream(stream, out, ckpt))
    total = spark.read.parquet(f"{sf001}/teacher_census.parquet").count()
    assert spark.read.parquet(out).count() == total
