"""Data checks: null profiles, shard reconciliation and table fingerprints."""

from __future__ import annotations

from edulake.operators.quality import fingerprint, null_profile, reconcile_counts


def test_fingerprint_ignores_order_but_not_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k int, v string")
    same = spark.createDataFrame([(2, None), (1, "x"), (1, "x")], "k int, v string")
    other = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k int, v string")
    wider = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "k long, v string")
    assert fingerprint(a) == fingerprint(same)
    assert fingerprint(a) != fingerprint(other)
    assert fingerprint(a) != fingerprint(wider)


def test_null_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([("", None), (" ", 1), (None, None)], "s string, n int")
    row = null_profile(df).first()
    assert (row.s, row.n) == (1, 2)


def test_reconcile_flags_a_missing_part(spark):
    parts = spark.createDataFrame([(2017,), (2017,), (2018,)], "y int")
    whole = spark.createDataFrame([(2017,), (2018,)], "y int")
    got = {r.y: (r.expected, r.actual, r.ok) for r in reconcile_counts(parts, whole, "y").collect()}
    assert got == {2017: (2, 1, False), 2018: (1, 1, True)}


def test_fingerprint_notices_a_value_in_another_column(spark):
    of = lambda a, b: fingerprint(spark.createDataFrame([(a, b)], "a string, b string"))
    assert of(None, "x") != of("x", None)
    assert of("x", None) == of("x", None)
