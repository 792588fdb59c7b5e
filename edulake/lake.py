"""Where layer tables live and how they are named.

A lake is a root folder on shared storage with one sub-folder per layer (``bronze``,
``silver``, ``gold``, plus ``checks`` and ``quarantine``), a table format, and the
catalog database that published tables go to.

The root comes from the session setting ``spark.edulake.root``; when it is unset the
lake sits under the session's warehouse folder, which a cluster already places on
shared storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

ROOT_SETTING = "spark.edulake.root"
DATABASE_SETTING = "spark.edulake.database"
FORMAT_SETTING = "spark.edulake.format"

BRONZE, SILVER, GOLD, CHECKS, QUARANTINE = "bronze", "silver", "gold", "checks", "quarantine"


@dataclass(frozen=True)
class Lake:
    """A lake root, its table format and its catalog database (``None``: the current one)."""

    root: str
    fmt: str = "parquet"
    database: str | None = None

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def child(self, suffix: str, database: str | None = None) -> "Lake":
        """A separate lake below this one, for example for a trial run."""
        return replace(self, root=f"{self.root.rstrip('/')}/{suffix}", database=database or self.database)


def default_lake(spark: SparkSession) -> Lake:
    """The lake named by the session settings, or one under the warehouse folder."""
    root = spark.conf.get(ROOT_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/edulake"
    return Lake(root=root, fmt=spark.conf.get(FORMAT_SETTING, "parquet"), database=spark.conf.get(DATABASE_SETTING, None) or None)


def scratch_lake(spark: SparkSession, purpose: str) -> Lake:
    """A fresh lake below the default one, unique to this call."""
    return default_lake(spark).child(f"_runs/{purpose}-{uuid.uuid4().hex[:12]}")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names (``spark.checkpoint.dir``).

    Streaming checkpoints and lineage cuts go here. When the session names none, a
    folder below the lake root is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = default_lake(spark).root.rstrip("/") + "/_checkpoints"
    return root.rstrip("/")
