"""Tables that batches of changes keep current, key by key.

Rows lie in a fixed number of buckets by the hash of their key, so the number of folders does not
grow with the keys. A batch writes the buckets that it touches anew, into a folder of its own. Then
one small state file names the folder that now holds each bucket. Readers follow the newest
state file, so they see all of a batch or nothing of it, and a reader that began before it finishes
on the old folders.

A state also records the last batch of each writer. A batch that comes again after it was recorded
changes nothing. One that was stopped before starts from the state before it, so nothing is lost or doubled.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake.sinks import layers

STATE_PREFIX = "state-"
BUCKET = "_bucket"
BUCKETS = 64


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table at the same time; the batch can be tried again."""


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` in format ``fmt`` whose rows belong together by the column ``key``.

    ``buckets`` counts for a new table only; it must be the same for all later writers.
    """

    spark: SparkSession
    path: str
    key: str
    fmt: str = "parquet"
    buckets: int = BUCKETS

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def state(self) -> dict:
        """What the newest state file says; an empty table has number 0."""
        names = [n for n in layers.list_names(self.spark, self.path) if n.startswith(STATE_PREFIX)]
        if not names:
            return {"number": 0, "folders": {}, "writers": {}, "schema": None}
        return json.loads(layers.read_text(self.spark, f"{self.path}/{max(names)}"))

    def _load(self, state: dict, buckets: list[str]) -> DataFrame:
        schema = T.StructType.fromJson(state["schema"])
        if not buckets:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.fmt).schema(schema).load([f"{self.path}/{state['folders'][b]}/{BUCKET}={b}" for b in buckets])

    def read(self) -> DataFrame:
        """All rows as of now."""
        state = self.state()
        if state["schema"] is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._load(state, sorted(state["folders"]))

    def upsert(self, batch: DataFrame, writer: str, batch_id: int, choose: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows of every touched bucket with ``choose(stored rows + batch)``.

        ``choose`` decides for each key alone which rows stay. ``writer`` names a stream that
        counts its batches, for example by its checkpoint folder.
        """
        state = self.state()
        if state["writers"].get(writer, -1) >= batch_id:
            return
        touched = [str(r[0]) for r in batch.select(self._bucket()).distinct().collect()]
        merged = batch
        if state["schema"] is not None:
            merged = self._load(state, [b for b in touched if b in state["folders"]]).unionByName(batch)
        folder = f"batch-{uuid.uuid4().hex}"
        rows = choose(merged).select(*batch.columns)
        # Large buckets are written by several tasks.
        spread = rows.withColumn(BUCKET, self._bucket()).hint("rebalance", F.col(BUCKET))
        spread.write.format(self.fmt).partitionBy(BUCKET).save(f"{self.path}/{folder}")
        written = {n.split("=")[1] for n in layers.list_names(self.spark, f"{self.path}/{folder}") if n.startswith(f"{BUCKET}=")}
        kept = {b: f for b, f in state["folders"].items() if b not in touched}
        self._commit(
            {
                "number": state["number"] + 1,
                "folders": kept | {b: folder for b in written},
                "writers": state["writers"] | {writer: batch_id},
                "schema": state["schema"] or json.loads(rows.schema.json()),
            }
        )

    def _commit(self, state: dict) -> None:
        name = f"{STATE_PREFIX}{state['number']:012}"
        if not layers.create_text(self.spark, f"{self.path}/{name}", json.dumps(state)):
            raise ConcurrentWriteError(f"{self.path} was changed by another writer")
