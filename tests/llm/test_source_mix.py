import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from edulake.llm import source_mix

SCHEMA = "doc_id long, text string, source string, size string, target int"


def test_targets_stop_at_twice_the_source():
    sizes = {"b": 100, "a": 10, None: 1000, "c": 0}
    found = source_mix.source_targets(sizes, 1110)
    assert list(found) == ["a", "b", "c", None]
    assert found["a"] == 20 and found["c"] == 0 and found["b"] == 200
    assert found[None] == pytest.approx(1665 - 220)
    assert source_mix.source_targets({}, 0) == {}


def test_flow_repeats_only_what_it_must():
    shared, lone = ("a", "b"), ("a",)
    assert source_mix.route({shared: 100, lone: 100}, {"a": 100, "b": 100}) == {shared: 100, lone: 100}
    assert source_mix.route({shared: 100, lone: 100}, {"a": 100, "b": 150}) == {shared: 150, lone: 100}
    assert source_mix.route({shared: 100, lone: 100}, {"a": 500, "b": 500}) == {shared: 200, lone: 200}
    assert source_mix.route({shared: 50, lone: 80, ("c",): 7}, {"a": 60, "b": 0, "c": 9}) in (
        {shared: a, lone: 60 - a, ("c",): 9} for a in range(51)
    )


def test_sources_come_near_their_targets(spark):
    """Made-up texts of very uneven length and source."""
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice([1, 20, 50, 400]), rng.choice(["x", "x", "x", "y", "é", "", None])) for i in range(3000)]
    rows += [(None, "a b", "y"), (5, None, "x"), (6, "", "only empty"), rows[0]]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA)
    marked, quotas = source_mix.mix(docs, F.array(F.col("source")))
    found = marked.collect()
    assert len(found) == len(rows)
    assert [tuple(r) for r in sorted(found, key=str)] == [tuple(r) for r in sorted(source_mix.mix(docs.repartition(3), F.array(F.col("source")))[0].collect(), key=str)]
    taken = defaultdict(int)
    for r in found:
        assert r.size == len((r.row.text or "").split())
        assert 0 <= r.copies <= 2
        taken[r.row.source] += r.size * r.copies
    for q in quotas.collect():
        assert abs(taken[q.source] - q.target) <= 201
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in found)


def test_overlapping_sources_share_documents(spark):
    rows = [(i, "w " * 10, s) for i, s in enumerate([["a"], ["a", "b"], ["b", "a", "a"], ["c"], []] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, names array<string>")
    marked, quotas = source_mix.mix(docs, F.col("names"))
    taken = marked.groupBy(F.size("row.names").alias("n")).agg(F.sum(F.col("size") * F.col("copies")).alias("words")).collect()
    assert next(r.words for r in taken if r.n == 0) == 0
    assert sum(r.words for r in taken) == pytest.approx(sum(q.target for q in quotas.collect()), abs=20)


def test_empty_table(spark):
    assert source_mix.mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
