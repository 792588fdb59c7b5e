"""Delimited text files inside archives, however deep, as one table.

1. Tasks list the members of every archive. Archives among them are extracted and listed in turn.
2. Each delimited file is read from its archive once, as a stream, and stored in parts of whole
   records. A line break inside quotes ends no record. So one large file keeps many tasks busy afterwards.
3. Parts with the same header lie in one folder, which Spark reads with that header as its
   schema. No value is bound by position across layouts, and the driver opens no file.

Members with a ``..`` segment or a leading ``/`` in their path are left out.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake.operators.shape import SchemaMismatchError
from edulake.sinks.layers import read_path, write_table
from edulake.sources.archives import extract, is_unsafe, open_archive
from edulake.sources.delimited import header_names, relative_path
from edulake.sources.files import store_stream, unfinished_files

PART_BYTES = 64 << 20
MEMBERS = "archive_file string, archive string, member_path string"
STORED = "source_file string, file_id string, layout string, header string, parts int"


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for file, archive in zip(pdf["archive_file"], pdf["archive"]):
            with open_archive(file) as source:
                names = [m.filename for m in source.infolist() if not m.is_dir()]
            yield pd.DataFrame({"archive_file": file, "archive": archive, "member_path": pd.Series(names, dtype=object)})


def all_members(spark: SparkSession, root: str, work_dir: str) -> DataFrame:
    """The file members of all archives below ``root`` and of those inside them, safe paths only.

    ``archive`` is the path from ``root``, inner archives included; ``archive_file`` is where it can be
    opened. Inner archives are extracted below ``work_dir``.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.zip").load(root)
    archives = found.select(F.col("path").alias("archive_file"), relative_path(found["path"], spark, root).alias("archive"))
    levels = []
    while True:
        listed = archives.repartition(tasks, "archive_file").mapInPandas(_list_members, MEMBERS).where(~is_unsafe(F.col("member_path")))
        members = read_path(spark, write_table(listed, f"{work_dir}/members-{len(levels)}"))
        inner = members.where(F.lower("member_path").endswith(".zip"))
        levels.append(members.where(~F.lower("member_path").endswith(".zip")))
        if inner.isEmpty():
            break
        name = F.concat_ws("/", "archive", "member_path")
        inner = inner.select("archive_file", "member_path", name.alias("archive"), F.sha2(name, 256).alias("member_id"))
        inner = inner.withColumn("target", F.concat(F.lit(f"{work_dir}/inner/"), "member_id", F.lit(".zip")))
        with unfinished_files(work_dir) as unfinished:
            write_table(extract(inner, unfinished), f"{work_dir}/extracted-{len(levels)}")
        archives = inner.select(F.col("target").alias("archive_file"), "archive")
    every = levels[0]
    for level in levels[1:]:
        every = every.union(level)
    return every


def _record_end(data: bytes, quote: bytes) -> int:
    """Where the last whole record of ``data`` ends; ``data`` starts with a record."""
    inside, end = data.count(quote) % 2, len(data)
    while (at := data.rfind(b"\n", 0, end)) >= 0:
        inside ^= data.count(quote, at, end) % 2
        if not inside:
            return at + 1
        end = at
    return 0


def record_parts(stream, size: int = PART_BYTES, quote: bytes = b'"') -> Iterator[bytes]:
    """A delimited file in runs of whole records, of about ``size`` bytes each.

    A record longer than eight runs is an error, as a quote is then surely missing.
    """
    held = b""
    while chunk := stream.read(size):
        held += chunk
        if cut := _record_end(held, quote):
            yield held[:cut]
            held = held[cut:]
        elif len(held) > 8 * size:
            raise ValueError(f"no record ends within {len(held)} bytes; is a quote missing?")
    if held:
        yield held


def _plain_line_ends(records: bytes, quote: bytes = b'"') -> bytes:
    """The records with a line feed alone at their ends; line breaks inside quotes stay."""
    if b"\r\n" not in records:
        return records
    pieces = records.split(quote)
    pieces[::2] = (p.replace(b"\r\n", b"\n") for p in pieces[::2])
    return quote.join(pieces)


def _store_parts(target: str, unfinished: str, part_bytes: int, encoding: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for r in pdf.itertuples():
                with open_archive(r.archive_file) as archive, archive.open(r.member_path) as stream:
                    first = stream.readline()
                    header = first.decode(encoding).lstrip("﻿").rstrip("\r\n")
                    layout, parts = hashlib.sha256(header.encode()).hexdigest()[:16], 0
                    for parts, part in enumerate(record_parts(stream, part_bytes), start=1):
                        store_stream(io.BytesIO(header.encode(encoding) + b"\n" + _plain_line_ends(part)), f"{target}/{layout}/{r.file_id}-{parts:06}.csv", unfinished)
                yield pd.DataFrame([(r.source_file, r.file_id, layout, header, parts)], columns=["source_file", "file_id", "layout", "header", "parts"])

    return run


def read_archived_files(
    spark: SparkSession, root: str, work_dir: str, suffix: str = ".CSV", columns: Sequence[str] | None = None,
    sep: str = "|", encoding: str = "UTF-8", part_bytes: int = PART_BYTES,
) -> DataFrame:
    """All records of the members whose name ends exactly in ``suffix``, every column as text.

    ``source_file`` is the path of the archive and of the member in it. Values keep padding, separators,
    quotes and line breaks; an empty value is null. With ``columns``, the result has these,
    and a file without one of them is an error; otherwise it has those of all files, null where a file lacks one.
    ``work_dir`` is a new folder on shared storage, which holds the result's data.
    """
    source = F.concat_ws("/", F.regexp_replace("archive", r"(?i)\.zip(?=/|$)", ""), "member_path")
    members = all_members(spark, root, work_dir).where(F.col("member_path").endswith(suffix))
    members = members.select("archive_file", "member_path", source.alias("source_file"), F.sha2(F.concat_ws("/", "archive", "member_path"), 256).alias("file_id"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with unfinished_files(work_dir) as unfinished:
        stored = members.repartition(tasks, "file_id").mapInPandas(_store_parts(f"{work_dir}/parts", unfinished, part_bytes, encoding), STORED)
        stored = read_path(spark, write_table(stored, f"{work_dir}/stored"))

    rows = None
    for layout, header in stored.where("parts > 0").select("layout", "header").distinct().orderBy("layout").collect():
        names = header_names(header, sep)
        if missing := [c for c in columns or () if c not in names]:
            raise SchemaMismatchError(f"files with the header {header} lack {missing}")
        reader = spark.read.options(header=True, sep=sep, encoding=encoding, multiLine=True, lineSep="\n", quote='"', escape='"', mode="FAILFAST", enforceSchema=False)
        found = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in names])).csv(f"{work_dir}/parts/{layout}")
        found = found.select(F.substring_index("_metadata.file_name", "-", 1).alias("file_id"), *(F.nullif(f"`{c}`", F.lit("")).alias(c) for c in columns or names))
        rows = found if rows is None else rows.unionByName(found, allowMissingColumns=True)
    if rows is None:
        rows = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in ("file_id", *(columns or ()))]))
    return rows.join(stored.select("file_id", "source_file"), "file_id").drop("file_id")
