"""Delimited text files with a header, read with every column as text.

Spark's CSV reader takes column names from the first file and binds every other file
by position, so a file whose columns come in another order would be silently misread.
``read_by_header`` therefore groups files by their own header line and reads each
group with that header as its schema (``enforceSchema=False`` makes Spark check every
file's header against it), then stacks the groups by column name.

A file may also be a folder of parts, as Spark writes one; each part has the header line.

No type is inferred: codes such as ``000000`` or ``314E02`` stay text. An empty field
reads as null; padding is kept.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake.operators.shape import SchemaMismatchError, union_all
from edulake.sources.files import filesystem_of


def _reader(spark: SparkSession, sep: str, encoding: str):
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )


def header_names(line: str, sep: str = "|") -> tuple[str, ...]:
    """The column names in a header line."""
    names = next(csv.reader([line.lstrip("\ufeff").rstrip("\r\n")], delimiter=sep), [])
    return tuple(names)


def _first_part(filesystem, path: str) -> str:
    """``path``, or the first of its parts if it is a folder."""
    from pyarrow import fs

    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        return path
    parts = [part.path for part in filesystem.get_file_info(fs.FileSelector(path)) if part.base_name.startswith("part-")]
    if not parts:
        raise FileNotFoundError(f"no parts in {path}")
    return min(parts)


def files_by_header(spark: SparkSession, root: str, files: Sequence[str], sep: str = "|", encoding: str = "UTF-8") -> dict[tuple[str, ...], list[str]]:
    """``files`` (relative to ``root``) grouped by the column names in their header lines.

    Tasks read the first line of each file.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            headers = []
            for file in pdf["file"]:
                filesystem, path = filesystem_of(f"{root}/{file}")
                with filesystem.open_input_stream(_first_part(filesystem, path)) as stream, io.TextIOWrapper(stream, encoding, newline="\n") as text:
                    headers.append(text.readline())
            yield pdf.assign(header=headers)

    tasks = min(len(files), spark.sparkContext.defaultParallelism) or 1
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks, "file")
    found = listed.mapInPandas(read, "file string, header string").groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    groups: dict[tuple[str, ...], list[str]] = {}
    for r in found.orderBy("header").collect():
        groups.setdefault(header_names(r.header, sep), []).extend(r.files)
    return groups


def read_by_header(
    spark: SparkSession,
    root: str,
    files: Sequence[str],
    sep: str = "|",
    encoding: str = "UTF-8",
    layout: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``files`` (relative to ``root``), binding every value by its header name.

    Adds ``source_file``, the path relative to ``root``. With ``layout``, every file must
    carry every layout column (a missing one is an error, never a shift) and the output
    has exactly the layout columns, in order; otherwise each group keeps its own columns
    and the groups must agree.
    """
    root = root.rstrip("/")
    frames = []
    for header, members in files_by_header(spark, root, files, sep, encoding).items():
        if layout is not None:
            missing = [c for c in layout if c not in header]
            if missing:
                raise SchemaMismatchError(f"{members} lack layout columns {missing}")
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        df = (
            _reader(spark, sep, encoding)
            .option("enforceSchema", False)
            .schema(schema)
            .csv([f"{root}/{m}" for m in members])
        )
        file = F.regexp_replace(relative_path(F.col("_metadata.file_path"), spark, root), "/part-[^/]*$", "")
        df = df.withColumn("source_file", file)
        frames.append(df.select("source_file", *(layout if layout is not None else header)))
    return union_all(frames)


def relative_path(path_col, spark: SparkSession, root: str):
    """``path_col`` (a full file URI) with the qualified ``root`` prefix removed."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    qualified = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(base).toString().rstrip("/")
    # Spark reports local files as file:/// URIs while Hadoop qualifies them as file:/.
    tail = qualified.split(":", 1)[1].lstrip("/") if ":" in qualified else qualified.lstrip("/")
    return F.regexp_extract(path_col, "^[a-zA-Z]+:/*" + _escape(tail) + "/(.*)$", 1)


def _escape(text: str) -> str:
    import re

    return re.escape(text)
