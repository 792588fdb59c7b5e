"""Scalar column expressions.

Every function here builds a native Spark expression, so it runs inside whole-stage
code generation and never raises on bad input unless the function says it is strict.
The lenient casts do not depend on the session's ANSI setting: they validate the text
with a regular expression first and convert only what matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Optional surrounding white space, optional sign, digits, optional dot and digits.
_INTEGER_TEXT = r"^\s*([+-]?\d+)(?:\.\d+)?\s*$"
# Decimal number with optional sign, dot decimal and exponent.
_REAL_TEXT = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
# Exactly four digits but not 0000, surrounding white space allowed.
_YEAR_TEXT = r"^\s*((?!0000)\d{4})\s*$"
# First four-digit year (19xx or 20xx) in a file path.
_PATH_YEAR = r"((?:19|20)\d{2})"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _number(c: ColumnOrName, pattern: str, dtype: str) -> Column:
    """Group 1 of ``pattern`` in ``c`` as a number, or null when the text does not match.

    The text is matched once: what does not match is empty, and an empty text is no number.
    """
    return F.regexp_extract(_col(c), pattern, 1).try_cast(dtype)


def to_integer(c: ColumnOrName) -> Column:
    """Lenient text to 32-bit integer.

    Surrounding white space is ignored and a decimal fraction is dropped (toward zero),
    so ``'41.0'`` gives 41 and ``'12.7'`` gives 12. Anything else, an empty text, a
    value outside the 32-bit range and null give null.
    """
    return _number(c, _INTEGER_TEXT, "int")


def to_real(c: ColumnOrName, dtype: str = "double") -> Column:
    """Lenient text to floating point: a dot-decimal number, optionally with exponent.

    Placeholders such as ``'...'``, ``'-'``, ``'X'`` and comma decimals give null.
    """
    return _number(c, _REAL_TEXT, dtype)


def year_to_date(c: ColumnOrName) -> Column:
    """Four-digit year text to 1 January of that year; anything else gives null."""
    return F.make_date(_number(c, _YEAR_TEXT, "int"), F.lit(1), F.lit(1))


def year_to_timestamp(c: ColumnOrName) -> Column:
    """Year (number or number text) to midnight of 1 January, without time zone.

    Strict: a value that is not a whole year stops the job with an error rather than
    giving null; a missing value (null) stays null. ``TimestampNTZ`` keeps the
    wall-clock value in every session zone.
    """
    number = _col(c).cast("string").try_cast("double")
    whole = number.isNotNull() & (number == F.floor(number)) & number.between(1, 9999)
    year = number.cast("int")
    stamp = F.make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    message = F.concat(F.lit("not a whole year: "), _col(c).cast("string"))
    failure = F.raise_error(message).cast("timestamp_ntz")
    return F.when(_col(c).isNull(), F.lit(None).cast("timestamp_ntz")).when(whole, stamp).otherwise(failure)


def scale_units(c: ColumnOrName, factor: int = 1000) -> Column:
    """Counts published in thousands to counts of units, in 64-bit integers.

    The lenient integer conversion comes first, then the product, so ``'12.7'`` gives
    12000 and ``'2147484'`` gives 2147484000 without wrapping.
    """
    return to_integer(c).cast("long") * F.lit(factor).cast("long")


def round_measures(c: ColumnOrName, digits: int = 1) -> Column:
    """Round a double to ``digits`` decimals the way decimal-text formatting does.

    The exact binary value of the double is rounded, exact halves to even, and the
    result is the double nearest the rounded decimal: 0.15 gives 0.1, 0.45 gives 0.5
    and 4.35 gives 4.3. ``F.round`` (half up) and ``F.bround`` (half even on the decimal
    text) both disagree with this on many inputs. NaN and infinities pass through.
    """
    x = _col(c).cast("double")
    text = F.regexp_replace(F.format_number(x, digits), ",", "")
    special = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(special, x).otherwise(text.cast("double"))


# Age bands: lower bounds and the published labels. Three labels disagree with their
# bounds ([30,40) is '30 a 49' and so on); they are kept so tables match earlier releases.
AGE_BAND_EDGES = (15, 20, 30, 40, 50, 60)
AGE_BAND_LABELS = ("menos de 15", "15 a 19", "20 a 29", "30 a 49", "40 a 59", "50 a 69", "60+")
# Labels that agree with the bounds, for callers who want them.
AGE_BAND_LABELS_CORRECTED = ("menos de 15", "15 a 19", "20 a 29", "30 a 39", "40 a 49", "50 a 59", "60+")


def age_band(c: ColumnOrName, edges=AGE_BAND_EDGES, labels=AGE_BAND_LABELS) -> Column:
    """Integer age to its band label; a null age gives a null band."""
    if len(labels) != len(edges) + 1:
        raise ValueError("age_band needs one more label than edges")
    age = _col(c)
    expr = F.when(age < edges[0], F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(age < edge, F.lit(label))
    return F.when(age.isNotNull(), expr.otherwise(F.lit(labels[-1])))


def file_year(path: ColumnOrName) -> Column:
    """The first four-digit year (19xx or 20xx) in a file path, as an integer."""
    return _number(path, _PATH_YEAR, "int")


def file_region(path: ColumnOrName) -> Column:
    """The region of a school-census shard path ``.../DOCENTES_<region>.CSV``."""
    return F.nullif(F.regexp_extract(_col(path), r"DOCENTES_([A-Za-z]+)\.CSV", 1), F.lit(""))
