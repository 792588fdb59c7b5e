"""Projection, alignment, tagging, unpivot and union steps.

All are narrow transformations (no shuffle) except ``sort_rows``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SchemaMismatchError(ValueError):
    """Frames or tables whose columns or types do not line up."""


def _q(name: str) -> Column:
    """A column by exact name, even when the name holds dots."""
    return F.col(f"`{name}`")


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep and order the named columns."""
    return df.select(*[_q(c) for c in columns])


def project_renamed(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the source columns of ``mapping`` (source -> output), under the new names."""
    return df.select(*[_q(src).alias(dst) for src, dst in mapping.items()])


def copy_columns(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Add columns (output name -> expression or source name) in one projection."""
    return df.withColumns({dst: _q(src) if isinstance(src, str) else src for dst, src in mapping.items()})


def align_schema(
    df: DataFrame,
    vintage: Column | str,
    renames: Mapping[int, Mapping[str, str]],
    target_columns: Sequence[str],
) -> DataFrame:
    """Conform rows of older layouts to ``target_columns``.

    ``renames`` maps a vintage to ``{old name: target name}``. Rows of that vintage take
    the target column from the old one; rows of other vintages keep the target column.
    Columns outside ``target_columns`` are dropped. The vintage is a column computed from
    the source file, never guessed from which column happens to be filled. A target
    column that the frame lacks is an error.
    """
    missing = [c for c in target_columns if c not in df.columns]
    if missing:
        raise SchemaMismatchError(f"columns missing for the target layout: {missing}")
    v = F.col(vintage) if isinstance(vintage, str) else vintage
    exprs = []
    for target in target_columns:
        expr = None
        for year, mapping in renames.items():
            for old, new in mapping.items():
                if new == target:
                    if old not in df.columns:
                        raise SchemaMismatchError(f"vintage {year} lacks column {old}")
                    expr = (F.when(v == year, _q(old)) if expr is None else expr.when(v == year, _q(old)))
        exprs.append((expr.otherwise(_q(target)) if expr is not None else _q(target)).alias(target))
    return df.select(*exprs)


def rename_for_vintage(df: DataFrame, renames: Mapping[str, str], target_columns: Sequence[str]) -> DataFrame:
    """Align one vintage read on its own: rename old columns, keep the target layout.

    Used when each yearly file is read separately, so its frame has only its own
    columns. A target column absent after renaming is an error.
    """
    renamed = df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})
    missing = [c for c in target_columns if c not in renamed.columns]
    if missing:
        raise SchemaMismatchError(f"columns missing for the target layout: {missing}")
    return project(renamed, target_columns)


def tag_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column, for example the sheet a row came from."""
    return df.withColumn(name, F.lit(value))


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is not null."""
    return df.filter(_q(column).isNotNull())


_YEAR_SUFFIX = re.compile(r"^.*_(\d+)$")


def year_suffix_names(columns: Iterable[str]) -> dict[str, str]:
    """Map columns whose last ``_`` token is all digits to that token.

    Two columns that would get the same name are an error: for example ``IDEB_2017``
    and ``Projecao_2017`` cannot both become ``2017``.
    """
    mapping: dict[str, str] = {}
    seen: dict[str, str] = {}
    for c in columns:
        m = _YEAR_SUFFIX.match(c)
        if m:
            year = m.group(1)
            if year in seen:
                raise SchemaMismatchError(f"columns {seen[year]} and {c} both rename to {year}")
            seen[year] = c
            mapping[c] = year
    return mapping


def rename_year_suffix(df: DataFrame) -> DataFrame:
    """Rename year-suffixed measure columns to their year (see ``year_suffix_names``)."""
    return df.withColumnsRenamed(year_suffix_names(df.columns))


def unpivot_years(
    df: DataFrame, ids: Sequence[str], values: Sequence[str], var_name: str, value_name: str
) -> DataFrame:
    """Wide to long: each row gives one row per value column; nulls are kept."""
    return df.unpivot(list(ids), list(values), var_name, value_name)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name, keeping repeated rows.

    Every frame must have the same columns with the same types (order may differ); a
    missing column or another type is an error rather than a silent widening.
    """
    if not frames:
        raise ValueError("union_all needs at least one frame")
    first = {f.name: f.dataType for f in frames[0].schema.fields}
    for i, frame in enumerate(frames[1:], start=1):
        other = {f.name: f.dataType for f in frame.schema.fields}
        if other != first:
            raise SchemaMismatchError(f"frame {i} does not match frame 0: {sorted(set(other.items()) ^ set(first.items()), key=str)}")
    return reduce(lambda a, b: a.unionByName(b), frames).select(*frames[0].columns)


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Global ascending sort, nulls first."""
    return df.orderBy(*[_q(k).asc_nulls_first() for k in keys])
