"""Data checks: row counts, null profiles, shard reconciliation and table fingerprints.

Each check is a single aggregation, so it costs one pass (partial aggregation on every
task, then a tiny final merge) however large the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataCheckError(AssertionError):
    """A data check that failed."""


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def row_count(df: DataFrame) -> DataFrame:
    """One row, one column ``rows``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: for each column, the number of rows where it is null.

    Output columns carry the input column names, in input order. Empty strings and NaN
    are values, not nulls.
    """
    names = list(columns) if columns is not None else df.columns
    return df.agg(*[F.count_if(_q(c).isNull()).alias(c) for c in names])


def null_profile_long(df: DataFrame, columns: Sequence[str] | None = None, stage: str | None = None) -> DataFrame:
    """``null_profile`` as rows ``(stage, column_name, nulls)``, for storing as a check table."""
    names = list(columns) if columns is not None else df.columns
    wide = null_profile(df, names)
    long = wide.unpivot([], names, "column_name", "nulls")
    return long.select(F.lit(stage).cast("string").alias("stage"), "column_name", "nulls")


def reconcile_counts(parts: DataFrame, whole: DataFrame, by: str) -> DataFrame:
    """Check per ``by`` value that the row counts of ``parts`` add up to ``whole``.

    One grouped job over both inputs tagged and stacked, rather than one count per part.
    Output: ``(by, expected, actual, ok)``.
    """
    tagged = parts.select(_q(by).alias(by), F.lit(True).alias("__part")).unionByName(
        whole.select(_q(by).alias(by), F.lit(False).alias("__part"))
    )
    counts = tagged.groupBy(by).agg(
        F.count_if(F.col("__part")).alias("expected"),
        F.count_if(~F.col("__part")).alias("actual"),
    )
    return counts.withColumn("ok", F.col("expected") == F.col("actual")).orderBy(by)


def row_hashes(columns: Sequence[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row. Hashing skips nulls, so their places are hashed too."""
    values = [c for name in columns for c in (_q(name), _q(name).isNull())]
    return F.xxhash64(F.lit("first"), *values), F.xxhash64(F.lit("second"), *values)


def fingerprint(df: DataFrame) -> dict:
    """An order-independent fingerprint of a table as a bag of rows.

    Row count plus two sums of independent 64-bit row hashes (summed as decimals, so
    they do not overflow), and the schema. Two tables with equal fingerprints are equal
    as bags with overwhelming probability; computing it is one aggregation pass, with
    no copy of either table.
    """
    h1, h2 = row_hashes(df.columns)
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(h1.cast("decimal(20,0)")), F.lit(0)).alias("h1"),
        F.coalesce(F.sum(h2.cast("decimal(20,0)")), F.lit(0)).alias("h2"),
    ).first()
    return {"schema": df.schema.simpleString(), "rows": row["rows"], "h1": row["h1"], "h2": row["h2"]}


def require(ok: bool, message: str) -> None:
    """Raise ``DataCheckError`` unless ``ok``."""
    if not ok:
        raise DataCheckError(message)
