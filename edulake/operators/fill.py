"""Null-filling steps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

SENTINEL = "x"


def fill_sentinel(df: DataFrame, value: str = SENTINEL) -> DataFrame:
    """Replace null with ``value`` in every string column; other types keep their nulls."""
    return df.na.fill(value)


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace null with a per-column default code."""
    return df.fillna(dict(defaults))
