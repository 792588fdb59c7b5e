"""Incremental ingestion with Structured Streaming.

Each job reads a folder of Parquet files as a stream (new files are new input), keeps
its progress in a checkpoint folder on shared storage, and writes so that a replayed
micro-batch changes nothing:

* ``teacher_bronze_stream`` - census rows appended once each to a bronze table (the
  file sink's commit log makes the append exactly-once across restarts);
* ``landing_registry_stream`` - per archive, the member rows of its latest landing,
  rewritten per archive as listings arrive;
* ``payload_records_stream`` - per request address, the records of the latest usable
  response, rewritten per address; rejected responses go to a quarantine table;
* ``fetch_health_stream`` - API fetches per hour and status.

Registries are keyed tables (:mod:`edulake.sinks.keyed`): a micro-batch rewrites only the buckets
that it touches, and a stop at any moment loses and doubles nothing. Rows of one landing or one
response may arrive in any order and any split into batches. All jobs write in the format that they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edulake.functions.scalars import file_region, file_year
from edulake.lake import checkpoint_root
from edulake.sinks.keyed import KeyedTable
from edulake.sinks.layers import write_table
from edulake.sources import payloads as pl


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the session's shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def stream_folder(spark: SparkSession, folder: str, pattern: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files below ``folder`` whose names match ``pattern``, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _trigger(writer, every: str | None):
    """``availableNow`` (process what is present, then stop) or a processing-time interval."""
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- append-only bronze -----------------------------------------------------------------------


def teacher_bronze_stream(stream: DataFrame, bronze_path: str, checkpoint: str, every: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append census rows to bronze with region and file year from ``source_file``, exactly once.

    ``every``: ``None`` processes the input present now and stops; an interval such as
    ``"5 minutes"`` keeps the query running. The same holds for the jobs below.
    """
    out = stream.withColumn("regiao", file_region("source_file")).withColumn("ano_arquivo", file_year("source_file"))
    writer = out.writeStream.format(fmt).option("checkpointLocation", checkpoint).option("path", bronze_path)
    return _trigger(writer, every).start()


# -- keyed registries -----------------------------------------------------------------------


LANDING_COLUMNS = ("member_id", "archive_path", "member_path", "parent_member", "depth", "is_dir", "size_bytes", "landed_at")


def _latest_landing(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("archive_path").agg(F.max("landed_at").alias("landed_at"))
    return rows.join(latest, ["archive_path", "landed_at"], "left_semi").dropDuplicates(["member_id"])


def landing_registry(spark: SparkSession, path: str, fmt: str = "parquet") -> KeyedTable:
    return KeyedTable(spark, path, "archive_path", fmt)


def landing_registry_stream(stream: DataFrame, registry_path: str, checkpoint: str, every: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Keep, per archive, the member rows of its latest landing, as listings stream in."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        landing_registry(batch.sparkSession, registry_path, fmt).upsert(batch, checkpoint, batch_id, _latest_landing)

    writer = stream.select(*LANDING_COLUMNS).writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _trigger(writer, every).start()


PAYLOAD_COLUMNS = ("url", "request_id", "fetched_at", "record_no", "V", "D1C", "D3N", "D4N", "D5N")


def _latest_payload(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("url").agg(F.max(F.struct("fetched_at", "request_id")).alias("best"))
    return rows.join(latest.select("best.request_id"), "request_id", "left_semi").dropDuplicates(["request_id", "record_no"])


def payload_records_table(spark: SparkSession, path: str, fmt: str = "parquet") -> KeyedTable:
    return KeyedTable(spark, path, "url", fmt)


def rejected_payloads_table(spark: SparkSession, path: str, fmt: str = "parquet") -> KeyedTable:
    return KeyedTable(spark, path, "request_id", fmt)


def payload_records_stream(
    stream: DataFrame, records_path: str, quarantine_path: str, checkpoint: str, every: str | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Keep, per url, the records of its latest accepted response; quarantine the rest.

    A response without records is kept as one row with a null ``record_no``.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        flagged = pl.with_acceptance(batch).checkpoint(eager=True)
        rejected_payloads_table(spark, quarantine_path, fmt).upsert(
            pl.rejected_of(flagged), checkpoint, batch_id, lambda rows: rows.dropDuplicates(["request_id"])
        )
        accepted = flagged.filter(F.col("accepted"))
        records = accepted.select("url", "request_id", "fetched_at", F.posexplode_outer("records").alias("record_no", "r")).select(
            "url", "request_id", "fetched_at", F.col("record_no").cast("int").alias("record_no"),
            *[F.col(f"r.{f}").alias(f) for f in ("V", "D1C", "D3N", "D4N", "D5N")],
        )
        payload_records_table(spark, records_path, fmt).upsert(records, checkpoint, batch_id, _latest_payload)

    return _trigger(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint), every).start()


def fetch_health_stream(stream: DataFrame, table_path: str, checkpoint: str, every: str | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Fetches per hour (aligned to the hour, by ``fetched_at``) and response status.

    Complete output mode: each micro-batch rewrites the whole (small) table of hourly
    counts, so a late fetch - however late - updates its hour, and a replayed batch
    writes the same table again.
    """
    counts = stream.groupBy(F.window("fetched_at", "1 hour"), "http_status").agg(F.count(F.lit(1)).alias("requests"))
    out = counts.select(F.col("window.start").alias("window_start"), "http_status", "requests")

    def replace(batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession)
        write_table(batch.checkpoint(eager=True), table_path, fmt)

    writer = out.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)
    return _trigger(writer, every).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    _run(query)
