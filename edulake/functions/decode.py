"""Decoding coded answers into labels.

Three policies exist:

* ``decode`` - exact, whole-value lookup; an unknown code passes through unchanged and
  null stays null.
* ``decode_strict`` - the same lookup, but anything without a label becomes null.
* ``decode_by_vintage`` - the codebook is chosen by the release a row came from.

Small codebooks become literal maps that Catalyst folds into the projection, so a
whole table is decoded in one pass with no join and no shuffle. A codebook that is
itself a table (the 256-entry course list) is joined instead; see
``decode_from_table``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CodebookError(ValueError):
    """A codebook table that cannot be used (for example, a code listed twice)."""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def codebook_map(codebook: Mapping[str, str]) -> Column:
    """A literal ``map<string,string>`` column for a codebook."""
    if not codebook:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for code, label in codebook.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.create_map(*pairs)


def lookup(c: Column | str, codebook: Mapping[str, str]) -> Column:
    """The label of ``c`` in ``codebook``, or null when it has none."""
    return F.try_element_at(codebook_map(codebook), _col(c))


def decode(c: Column | str, codebook: Mapping[str, str]) -> Column:
    """Exact whole-value decode; unknown codes pass through, null stays null."""
    return F.coalesce(lookup(c, codebook), _col(c))


def decode_strict(c: Column | str, codebook: Mapping[str, str]) -> Column:
    """Exact decode where any value without a label becomes null (the row stays)."""
    return lookup(c, codebook)


def decode_by_vintage(
    c: Column | str,
    vintage: Column | str,
    codebooks: Mapping[int, Mapping[str, str]],
    default: Mapping[str, str],
) -> Column:
    """Decode with the codebook of the row's vintage; other vintages use ``default``."""
    v = _col(vintage)
    expr = None
    for year, book in codebooks.items():
        branch = decode(c, book)
        expr = F.when(v == F.lit(year), branch) if expr is None else expr.when(v == F.lit(year), branch)
    fallback = decode(c, default)
    return fallback if expr is None else expr.otherwise(fallback)


def decode_codes(df: DataFrame, codebooks: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Decode several columns in place, all in one projection."""
    return df.withColumns({name: decode(name, book) for name, book in codebooks.items()})


def known_codes(codebook: DataFrame, code_col: str = "code", label_col: str = "label") -> DataFrame:
    """Validate a codebook table; return it as ``(code, label)``.

    A code listed twice would double rows in a join, so it is refused. The check is one
    small aggregation over the codebook.
    """
    book = codebook.select(F.col(code_col).alias("code"), F.col(label_col).alias("label"))
    stats = book.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("code").alias("d"), F.count("code").alias("nn")).first()
    if stats["n"] != stats["d"] or stats["nn"] != stats["n"]:
        raise CodebookError(f"codebook has {stats['n']} rows but {stats['d']} distinct non-null codes")
    return book


def decode_from_table(
    df: DataFrame,
    columns: list[str],
    codebook: DataFrame,
    code_col: str = "code",
    label_col: str = "label",
) -> DataFrame:
    """Decode ``columns`` of ``df`` with a ``(code, label)`` table.

    Each column is a left join on the exact code, then ``coalesce(label, code)``: an
    unknown code passes through and null stays null. The codebook is checked for
    repeated codes first. Spark broadcasts it if its size in bytes allows that.
    """
    book = known_codes(codebook, code_col, label_col)
    out = df
    for i, name in enumerate(columns):
        code_alias, label_alias = f"__code_{i}", f"__label_{i}"
        side = book.select(F.col("code").alias(code_alias), F.col("label").alias(label_alias))
        out = (
            out.join(side, out[name] == side[code_alias], "left")
            .withColumn(name, F.coalesce(F.col(label_alias), F.col(name)))
            .drop(code_alias, label_alias)
        )
    return out.select(*df.columns)
