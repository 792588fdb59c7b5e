"""Scalar functions against plain-Python versions of the same rules, on odd values."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from edulake.functions import scalars

INTEGER_TEXT = re.compile(r"^\s*([+-]?\d+)(?:\.\d+)?\s*$", re.ASCII)
REAL_TEXT = re.compile(r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$", re.ASCII)


def py_integer(text):
    if text is None:
        return None
    m = INTEGER_TEXT.match(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


def py_real(text):
    if text is None:
        return None
    m = REAL_TEXT.match(text)
    return float(m.group(1)) if m else None


def py_band(age):
    if age is None:
        return None
    for edge, label in zip(scalars.AGE_BAND_EDGES, scalars.AGE_BAND_LABELS):
        if age < edge:
            return label
    return scalars.AGE_BAND_LABELS[-1]


ODD_TEXTS = ["41.0", " 38", "38 ", "12.7", "-1", "+7", "4l", "sem info", "", " ", "N/A", "...", "..", "-", "X",
             "6,8", "Valor", "1e3", ".5", "5.", "99999999999", "2147483647", "2147483648", "-2147483648", "\t12\n", None]
texts = st.one_of(st.sampled_from(ODD_TEXTS), st.text(alphabet=" +-.0123456789eE,x", max_size=12))


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_lenient_casts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select("t", scalars.to_integer("t").alias("i"), scalars.to_real("t").alias("r")).collect()
    for row in got:
        assert row.i == py_integer(row.t), row
        want = py_real(row.t)
        assert (row.r is None and want is None) or (row.r is not None and want is not None and math.isclose(row.r, want, rel_tol=1e-15)), row


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=50))
def test_round_measures_matches_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", scalars.round_measures("x").alias("y")).collect():
        assert row.y == round(row.x, 1), row


def test_round_measures_fixed_cases(spark):
    cases = {0.15: 0.1, 0.25: 0.2, 0.35: 0.3, 0.45: 0.5, 4.35: 4.3, 6.25: 6.2, 4.1000000000000005: 4.1}
    df = spark.createDataFrame([(k,) for k in cases], "x double")
    got = {r.x: r.y for r in df.select("x", scalars.round_measures("x").alias("y")).collect()}
    assert got == cases
    special = spark.createDataFrame([(float("nan"),), (float("inf"),)], "x double").select(scalars.round_measures("x").alias("y")).collect()
    assert math.isnan(special[0].y) and special[1].y == float("inf")


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-50, max_value=130)), min_size=1, max_size=60))
def test_age_band_matches_python(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "a int")
    for row in df.select("a", scalars.age_band("a").alias("b")).collect():
        assert row.b == py_band(row.a)


def test_year_conversions(spark):
    df = spark.createDataFrame([("2017",), (" 2018 ",), ("Ano",), ("",), (None,), ("17",), ("2017.0",)], "t string")
    got = {r.t: r.d for r in df.select("t", scalars.year_to_date("t").alias("d")).collect()}
    assert got == {"2017": dt.date(2017, 1, 1), " 2018 ": dt.date(2018, 1, 1), "Ano": None, "": None, None: None, "17": None, "2017.0": None}
    ts = spark.createDataFrame([("1998",), ("2005.0",)], "t string").select(scalars.year_to_timestamp("t").alias("v")).collect()
    assert [r.v for r in ts] == [dt.datetime(1998, 1, 1), dt.datetime(2005, 1, 1)]


def test_year_to_timestamp_is_strict(spark):
    import pytest

    with pytest.raises(Exception):
        spark.createDataFrame([("1998.5",)], "t string").select(scalars.year_to_timestamp("t")).collect()


def test_year_to_timestamp_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = spark.createDataFrame([("2005",)], "t string").select(scalars.year_to_timestamp("t").alias("v")).first()
        assert row.v == dt.datetime(2005, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_scale_units_is_64_bit(spark):
    row = spark.createDataFrame([("2147484",)], "t string").select(scalars.scale_units("t").alias("v")).first()
    assert row.v == 2147484000


def test_casts_do_not_depend_on_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            rows = spark.createDataFrame([("4l",), ("41.0",), ("99999999999",)], "t string").select(
                scalars.to_integer("t").alias("v")
            ).collect()
            assert [r.v for r in rows] == [None, 41, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_file_year_and_region(spark):
    df = spark.createDataFrame([("censo2018/DOCENTES_NORDESTE.CSV",), ("microdados_superior_2019/dados/SUP_ALUNO_2019.CSV",)], "p string")
    got = [tuple(r) for r in df.select(scalars.file_year("p"), scalars.file_region("p")).collect()]
    assert got == [(2018, "NORDESTE"), (2019, None)]
