"""Layer tables and catalog publishing.

* ``overwrite_layer`` replaces a layer table (optionally partitioned).
* ``append_layer`` adds rows after a schema check; with ``batch_col`` it writes the
  batch as a partition and replaces only that partition, so rerunning a batch never
  adds its rows twice.
* ``read_layer`` scans a layer table by path.
* ``publish_table`` writes the gold table once, below its gold-layer path, and points its
  published name in the catalog there.

A table is a folder of versions. Each replacement is written to a new version, and a schema
file is stored in it once all its rows are there. Readers take the newest version that
has one. So a reader that opened a table before it was replaced still finishes, and a write
that stops halfway leaves the table as it was. Older versions are left to the retention
rules of the storage.

Reads use the stored schema, so partition values such as ``'000000'`` or ``'2017'`` come
back with their written types instead of being re-inferred from folder names.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T

from edulake.lake import GOLD, Lake
from edulake.operators.shape import SchemaMismatchError

SCHEMA_FILE = "_edulake_schema.json"
VERSION_PREFIX = "version-"


# -- small files on the cluster file system ---------------------------------------------


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (created or replaced) through the Hadoop file system."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file that appears whole or not at all; false if there is one already."""
    fs, p = _fs_path(spark, path)
    draft = f"{p.getParent()}/_{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    if not fs.exists(p) and fs.rename(_fs_path(spark, draft)[1], p):
        return True
    fs.delete(_fs_path(spark, draft)[1], False)
    return False


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return _jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def file_facts(spark: SparkSession, files: Sequence[str]) -> list[tuple]:
    """Folder, name, length and time of change of each file, from one listing per folder."""
    found, wanted = [], set(files)
    for folder in sorted({f.rsplit("/", 1)[0] for f in files}):
        fs, p = _fs_path(spark, _jvm(spark).java.net.URI(folder))
        names = {f.rsplit("/", 1)[1] for f in wanted if f.rsplit("/", 1)[0] == folder}
        found += [(folder, s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p) if quote(s.getPath().getName()) in names or s.getPath().getName() in names]
    return sorted(found)


# -- schema sidecar -----------------------------------------------------------------------


def store_schema(df: DataFrame, path: str, partition_by: Sequence[str] | None) -> None:
    spark = df.sparkSession
    payload = {"schema": json.loads(df.schema.json()), "partition_by": list(partition_by or [])}
    write_text(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}", json.dumps(payload))


def stored_schema(spark: SparkSession, path: str) -> tuple[T.StructType, list[str]] | None:
    """The schema and partition columns stored with a layer table, if any."""
    text = read_text(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")
    if text is None:
        return None
    payload = json.loads(text)
    return T.StructType.fromJson(payload["schema"]), payload.get("partition_by", [])


# -- versions -----------------------------------------------------------------------------


def new_version(path: str) -> str:
    """A folder for the next version of the table at ``path``."""
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of the table at ``path``, if any."""
    for name in sorted(list_names(spark, path), reverse=True):
        if name.startswith(VERSION_PREFIX) and path_exists(spark, f"{path.rstrip('/')}/{name}/{SCHEMA_FILE}"):
            return f"{path.rstrip('/')}/{name}"
    return None


# -- writes -------------------------------------------------------------------------------

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32


def partitioned(writer: DataFrameWriter, spark: SparkSession, columns: Sequence[str]) -> DataFrameWriter:
    """``writer`` with a folder per value of ``columns``.

    A task writes up to ``OPEN_FILES`` folders side by side, where Spark would by default sort all its rows
    in memory first. The rows of further folders are sorted. A number that the session sets itself stays.
    """
    if int(spark.conf.get(OPEN_FILES_SETTING, "0")) == 0:
        spark.conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
    return writer.partitionBy(*columns)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None) -> str:
    """Replace the table at ``path`` with ``df`` in one Spark job; returns the new version's folder.

    ``df`` may read the table that it replaces.
    """
    version = new_version(path)
    writer = df.write.format(fmt)
    if partition_by:
        writer = partitioned(writer, df.sparkSession, partition_by)
    writer.save(version)
    store_schema(df, version, partition_by)
    return version


def overwrite_layer(
    df: DataFrame, lake: Lake, layer: str, name: str, partition_by: Sequence[str] | None = None
) -> str:
    """Replace layer table ``layer/name``; returns the new version's folder."""
    return write_table(df, lake.path(layer, name), lake.fmt, partition_by)


def _same_columns(expected: T.StructType, actual: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in expected.fields] == [(f.name, f.dataType) for f in actual.fields]


def append_layer(df: DataFrame, lake: Lake, layer: str, name: str, batch_col: str | None = None) -> str:
    """Add ``df`` to layer table ``layer/name``, creating it if absent.

    The stored table's column names, order and types must equal ``df``'s; otherwise the
    append is refused and nothing changes. With ``batch_col`` the table is partitioned by
    that column and each write replaces only the batches (partitions) present in ``df``,
    so writing a batch again replaces it instead of adding its rows twice.
    """
    spark = df.sparkSession
    table = lake.path(layer, name)
    path = current_version(spark, table) or new_version(table)
    partition_by = [batch_col] if batch_col else []
    stored = stored_schema(spark, path)
    if stored is not None:
        schema, stored_parts = stored
        if not _same_columns(schema, df.schema) or stored_parts != partition_by:
            raise SchemaMismatchError(
                f"append to {path} refused: table has {schema.simpleString()} partitioned by {stored_parts}, "
                f"rows have {df.schema.simpleString()} partitioned by {partition_by}"
            )
    writer = df.write.format(lake.fmt)
    if batch_col:
        writer = partitioned(writer.mode("overwrite").option("partitionOverwriteMode", "dynamic"), spark, partition_by)
    else:
        writer = writer.mode("append")
    writer.save(path)
    if stored is None:
        store_schema(df, path, partition_by)
    return path


# -- reads --------------------------------------------------------------------------------


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table, or one version of it, with its stored schema, columns in written order."""
    path = current_version(spark, path) or path
    stored = stored_schema(spark, path)
    if stored is None:
        return spark.read.format(fmt).load(path)
    schema, _ = stored
    return spark.read.format(fmt).schema(schema).load(path).select(*[f"`{c}`" for c in schema.fieldNames()])


def read_layer(spark: SparkSession, lake: Lake, layer: str, name: str) -> DataFrame:
    """Scan layer table ``layer/name`` by path."""
    return read_path(spark, lake.path(layer, name), lake.fmt)


# -- catalog ------------------------------------------------------------------------------


def publish_table(
    df: DataFrame, lake: Lake, name: str, partition_by: Sequence[str] | None = None, layer: str = GOLD
) -> str:
    """Write ``df`` as gold table ``name`` and register it in the catalog under ``name``.

    One write; the catalog table's location is the new version, whose folder is returned. Any
    earlier table of that name is replaced, data and schema alike (never merged), and only
    once all rows are written.
    """
    spark = df.sparkSession
    version = write_table(df, lake.path(layer, name), lake.fmt, partition_by)
    if lake.database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{lake.database}`")
    table = lake.table_name(name)
    if not partition_by and _moves(spark, table, df.schema, lake.fmt):
        # Readers by name find the table at every moment.
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
        return version
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    described = "" if lake.fmt == "delta" else f"({columns})"  # Delta keeps its own schema
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} {described} USING {lake.fmt} {parts if described else ''} LOCATION '{version}'")
    if parts and described:
        spark.catalog.recoverPartitions(table)
    return version


def _moves(spark: SparkSession, table: str, schema: T.StructType, fmt: str) -> bool:
    """Whether ``table`` is there, unpartitioned, with these columns and this format."""
    if not spark.catalog.tableExists(table):
        return False
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    return facts.get("Provider", "").lower() == fmt and "# Partition Information" not in facts and _same_columns(spark.table(table).schema, schema)


def publish_partitioned(df: DataFrame, lake: Lake, name: str, by: Sequence[str]) -> str:
    """``publish_table`` partitioned by ``by``; a filter on those columns prunes folders."""
    return publish_table(df, lake, name, partition_by=by)


def read_published(spark: SparkSession, lake: Lake, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a published table by name, columns in ``columns`` order when given.

    A partitioned table returns its partition columns last, so callers pass the
    published column order.
    """
    df = spark.table(lake.table_name(name))
    return df.select(*[f"`{c}`" for c in columns]) if columns else df
