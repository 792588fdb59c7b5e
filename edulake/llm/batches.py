"""Helpers for operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, SparkSession

from edulake.lake import checkpoint_root
from edulake.sources.raw import read_raw

CHUNK_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "documents")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later jobs neither
    compute it again nor depend on one executor."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``CHUNK_BYTES`` of text each.

    A single longer text is a run of its own, so memory follows the longest text and
    not the number of rows that Spark puts into a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
        starts = [*np.flatnonzero(np.diff(part, prepend=-1)), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            yield batch.slice(a, b - a)
    # Python workers live on after their task, so they give back what it needed.
    pa.default_memory_pool().release_unused()


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty.

    ``bytes.split`` and ``bytes.lower`` know ASCII white space and letters only.
    """
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def as_texts(column: pa.Array) -> list[str]:
    """Each text; a null text is empty."""
    return [t or "" for t in column.to_pylist()]
