"""Rectangular regions of worksheets, read from a table of stored cells.

A workbook arrives as one row per stored cell: ``workbook``, ``sheet`` (0-based
position), ``row_num`` and ``col_num`` (1-based), ``cell_ref`` and ``value`` (stored
text, or the cached result of a formula). A region is read the way a spreadsheet
reader does it without a header row: skip ``skip_top`` rows, drop the ``skip_bottom``
rows counted back from the last row that holds any value, keep chosen columns. Every
row number inside the region gives one output row, whether or not it has cells.

The whole read is two aggregations: cells to rows (grouped by workbook, sheet and row),
then rows to the last filled row of each sheet. Copies of a cell (same workbook, sheet
and reference) collapse in the first aggregation, because they hold the same value.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ("workbook", "sheet", "row_num")


def column_number(letters: str) -> int:
    """Spreadsheet column letters to a 1-based column number: ``A`` is 1, ``CI`` is 87."""
    if not re.fullmatch(r"[A-Za-z]+", letters):
        raise ValueError(f"not a column reference: {letters!r}")
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def column_span(spec: str) -> list[int]:
    """``'CI:CT'`` or ``'B'`` to the list of 1-based column numbers it covers."""
    if ":" in spec:
        first, last = spec.split(":")
        a, b = column_number(first), column_number(last)
        if b < a:
            raise ValueError(f"backwards column range: {spec}")
        return list(range(a, b + 1))
    return [column_number(spec)]


def layout(names: Sequence[str], *spans: str) -> dict[str, int]:
    """Name the columns covered by ``spans`` in order: ``layout(['Rede', 'a', 'b'], 'B', 'C:D')``."""
    numbers = [n for s in spans for n in column_span(s)]
    if len(numbers) != len(names):
        raise ValueError(f"{len(names)} names for {len(numbers)} columns")
    return dict(zip(names, numbers))


def _field_of(layouts: Mapping[int, Mapping[str, int]]) -> Column:
    """Per cell, the name its column has in its sheet's layout (null when not chosen)."""
    expr = None
    for sheet, cols in layouts.items():
        pairs = []
        for name, num in cols.items():
            pairs += [F.lit(num), F.lit(name)]
        lookup = F.try_element_at(F.create_map(*pairs), F.col("col_num"))
        expr = F.when(F.col("sheet") == sheet, lookup) if expr is None else expr.when(F.col("sheet") == sheet, lookup)
    return expr


def read_sheet_region(
    cells: DataFrame,
    layouts: Mapping[int, Mapping[str, int]],
    skip_top: int,
    skip_bottom: int,
) -> DataFrame:
    """Rows of a headerless region of every workbook in ``cells``.

    ``layouts`` maps a sheet position to ``{output name: column number}``; every sheet
    must use the same output names. Output: ``workbook, sheet, row_num`` and one text
    column per name, null where no cell or no value is stored.
    """
    names = list(next(iter(layouts.values())))
    if any(list(cols) != names for cols in layouts.values()):
        raise ValueError("every sheet layout must name the same columns in the same order")
    scoped = cells.filter(F.col("sheet").isin(list(layouts))).withColumn("__field", _field_of(layouts))
    rows = scoped.groupBy(*KEYS).agg(
        F.max(F.col("value").isNotNull()).alias("__has_value"),
        *[F.max(F.when(F.col("__field") == name, F.col("value"))).alias(name) for name in names],
    )
    bounds = rows.groupBy("workbook", "sheet").agg(F.max(F.when(F.col("__has_value"), F.col("row_num"))).alias("__last"))
    first, last = F.lit(skip_top + 1), F.col("__last") - F.lit(skip_bottom)
    numbers = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    skeleton = bounds.select("workbook", "sheet", F.explode(numbers).alias("row_num"))
    return skeleton.join(rows.drop("__has_value"), list(KEYS), "left").select(*KEYS, *[F.col(f"`{n}`") for n in names])


def workbooks_under(cells: DataFrame, prefix: str) -> DataFrame:
    """Cells of the workbooks whose path starts with ``prefix``."""
    return cells.filter(F.col("workbook").startswith(prefix))
