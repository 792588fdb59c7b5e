"""Token ids of whole corpora in packed files.

Documents are dealt to tasks by ``doc_id``, so their ids follow each other in ascending
order from file to file. A file is a table of segments. Each segment holds the ids of
some whole documents, packed by :mod:`edulake.llm.packed_ids`:

* ``part`` and ``segment``: the place in the order of all segments;
* ``n_ids``: ids in the segment;
* ``doc_ids`` and ``sizes``: its documents, and how many ids each has;
* ``words``, ``blocks`` and ``escapes``: the packed ids as little-endian integers of 8, 4
  and 8 bytes.

Spark writes the files, to any store that it reaches, and only whole tasks are committed.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edulake.lake import checkpoint_root
from edulake.llm.batches import as_texts, chunks, read_documents
from edulake.llm.packed_ids import PackedIds
from edulake.llm.tokens import BYTE_BPE, encode_texts, tokenizer_path

END_ID = 2

SEGMENTS = (
    "part int, segment int, n_ids long, doc_ids array<long>, sizes array<long>, "
    "words binary, blocks binary, escapes binary"
)


def write_token_files(docs: DataFrame, path: str, end_id: int = END_ID, tokenizer_dir: str | None = None) -> None:
    """Encode every row of ``docs`` and write the ids, with ``end_id`` after each text, to the new folder ``path``.

    Rows are ordered by ``doc_id``, nulls first, then by text. A null text is empty: it has
    the end id only. Repeated rows are written as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for segment, rows in enumerate(chunks(batches)):
            ids, sizes = encode_texts(as_texts(rows["text"]), tokenizer_path(BYTE_BPE, tokenizer_dir))
            packed = PackedIds.pack(np.insert(ids, np.cumsum(sizes), end_id))
            binary = [packed.words.astype("<u8"), packed.blocks.astype("<u4"), packed.escapes.astype("<u8")]
            columns = [[part], [segment], [packed.size], [rows["doc_id"].to_pylist()], [(sizes + 1).tolist()], *([x.tobytes()] for x in binary)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            names = ["part", "segment", "n_ids", "doc_ids", "sizes", "words", "blocks", "escapes"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SEGMENTS).write.parquet(path)


def segment_starts(segments: DataFrame) -> DataFrame:
    """``part``, ``segment`` and ``first``: how many ids come before each segment.

    Only one row per part goes through a single task.
    """
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    return segments.select("part", "segment", inside.alias("inside")).join(parts, "part").select("part", "segment", (F.col("before") + F.col("inside")).alias("first"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document, from the packed ids.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` with the end
    id, and ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                of = lambda name: batch[name][row]
                binary = [np.frombuffer(of(name).as_py(), dtype=kind) for name, kind in (("words", "<u8"), ("blocks", "<u4"), ("escapes", "<u8"))]
                ids = PackedIds(of("n_ids").as_py(), *binary).unpack().astype("<u4")
                sizes = np.asarray(of("sizes").values)
                starts = np.cumsum(sizes) - sizes
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(starts.tolist(), sizes.tolist())]
                place = [pa.array(np.full(len(sizes), of(name).as_py(), dtype=np.int32)) for name in ("part", "segment")]
                columns = [*place, of("doc_ids").values, pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.record_batch(columns, names=["part", "segment", "doc_id", "inside", "n_tokens", "ids_crc32"])

    docs = segments.mapInArrow(run, "part int, segment int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    found = docs.join(segment_starts(segments.select("part", "segment", "n_ids")), ["part", "segment"])
    return found.select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_index(docs: DataFrame) -> DataFrame:
    """Write the ids of ``docs`` below the shared checkpoint folder and read them back."""
    path = f"{checkpoint_root(docs.sparkSession)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, path)
    return read_token_files(docs.sparkSession, path)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, size and checksum of every document in newly written token files."""
    return token_index(read_documents(spark, data_dir))
