"""Running a job: its writes, its progress journal, and stopping and resuming.

A job is a function ``body(ctx, inputs)`` that writes tables only through its
``JobContext``. Every write is one Spark job that replaces a whole table, so running a job
twice leaves the same tables as running it once. Later steps read the very version that this
run wrote, so runs of a job at the same time don't mix.

Progress is journalled under ``<lake>/_progress/<job>/<run id>/``: one marker per
completed write and ``_complete`` at the end, and a digest of what the run reads. A run started with
``resume=True`` picks up the latest run if it is unfinished and read the same input, and reads the tables it already
completed; because later steps read earlier layers back from storage, a resumed run ends with the same
tables as one clean run. ``stop_after`` ends a run right after the named write, which
is how restarts are exercised.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from edulake.lake import Lake
from edulake.operators.quality import fingerprint
from edulake.sinks import layers


class JobStopped(RuntimeError):
    """Raised when a run is asked to stop after a given write."""


@dataclass
class Written:
    """One table a job wrote: ``name`` is ``layer/table`` or the catalog name."""

    name: str
    kind: str  # "layer" or "catalog"
    path: str
    skipped: bool = False


def input_digest(inputs: Mapping[str, DataFrame]) -> str:
    """Changes with the files that ``inputs`` read, and with what is done to their rows.

    Tables that are not read from files count by their rows.
    """
    digest = hashlib.sha256()
    for name, df in sorted(inputs.items()):
        plan = re.sub(r"#\d+L?|@[0-9a-f]+|0x[0-9a-f]+", "", df._jdf.queryExecution().optimizedPlan().toString())
        files = layers.file_facts(df.sparkSession, df.inputFiles()) or fingerprint(df)
        digest.update(json.dumps([name, plan, files], default=str).encode())
    return digest.hexdigest()


@dataclass
class JobContext:
    spark: SparkSession
    lake: Lake
    job: str
    stop_after: str | None = None
    resume: bool = False
    reads: str = ""  # digest of the input
    written: list[Written] = field(default_factory=list)
    run_id: str = ""
    _done: dict[str, str] = field(default_factory=dict)  # marker -> folder written

    def __post_init__(self) -> None:
        self._journal = f"{self.lake.root.rstrip('/')}/_progress/{self.job}"
        if self.resume:
            for run in sorted(layers.list_names(self.spark, self._journal), reverse=True):
                names = layers.list_names(self.spark, f"{self._journal}/{run}")
                if "_complete" not in names and layers.read_text(self.spark, f"{self._journal}/{run}/_input") == self.reads:
                    self.run_id = run
                    self._done = {n[:-5]: layers.read_text(self.spark, f"{self._journal}/{run}/{n}") for n in names if n.endswith(".done")}
                break
        if not self.run_id:
            self.run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
            layers.write_text(self.spark, f"{self._journal}/{self.run_id}/_input", self.reads)

    # -- journal ------------------------------------------------------------------------

    @staticmethod
    def _marker(name: str) -> str:
        return name.replace("/", "__").replace(".", "_")

    def _after_write(self, written: Written) -> None:
        self.written.append(written)
        if not written.skipped:
            layers.write_text(self.spark, f"{self._journal}/{self.run_id}/{self._marker(written.name)}.done", written.path)
        if self.stop_after is not None and written.name == self.stop_after:
            raise JobStopped(f"{self.job} stopped after {written.name}")

    def complete(self) -> None:
        layers.write_text(self.spark, f"{self._journal}/{self.run_id}/_complete", "")

    # -- writes -------------------------------------------------------------------------

    def _write(self, name: str, kind: str, write: Callable[[], str]) -> DataFrame:
        path = self._done.get(self._marker(name))
        skipped = path is not None
        path = path or write()
        self._after_write(Written(name, kind, path, skipped))
        return layers.read_path(self.spark, path, self.lake.fmt)

    def write_layer(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace ``layer/name`` with ``df`` and return the stored table, read back."""
        return self._write(f"{layer}/{name}", "layer", lambda: layers.overwrite_layer(df, self.lake, layer, name, partition_by))

    def publish(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Write the gold table, register it in the catalog and return it, read back."""
        return self._write(self.lake.table_name(name), "catalog", lambda: layers.publish_table(df, self.lake, name, partition_by=partition_by))

    def path_of(self, name: str) -> str:
        """The folder that this run wrote ``name`` to."""
        return next(w.path for w in self.written if w.name == name)


@dataclass(frozen=True)
class JobSpec:
    """A named job: the raw tables it reads and the body that writes its tables."""

    name: str
    inputs: tuple[str, ...]
    body: Callable[[JobContext, Mapping[str, DataFrame]], DataFrame]
    gold_table: str


def run_job(
    spark: SparkSession,
    spec: JobSpec,
    inputs: Mapping[str, DataFrame],
    lake: Lake,
    stop_after: str | None = None,
    resume: bool = False,
) -> tuple[DataFrame, JobContext]:
    """Run ``spec`` on ``inputs``; returns the published gold table and the run context."""
    ctx = JobContext(spark, lake, spec.name, stop_after=stop_after, resume=resume, reads=input_digest(inputs))
    gold = spec.body(ctx, inputs)
    ctx.complete()
    return gold, ctx
