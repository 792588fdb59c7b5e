"""Keyed tables: replays, stops between a write and its record, and hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edulake.sinks import layers
from edulake.sinks.keyed import ConcurrentWriteError, KeyedTable

SCHEMA = "key string, at int, value string"


def latest(rows):
    return rows.join(rows.groupBy("key").agg(F.max("at").alias("at")), ["key", "at"], "left_semi").distinct()


def contents(table):
    return sorted(map(tuple, table.read().collect()), key=str)


@pytest.fixture(params=["parquet", "orc"])
def table(spark, tmp_path, request):
    return KeyedTable(spark, str(tmp_path / "table"), "key", request.param, buckets=4)


def test_batches_replace_keys_only_once(spark, table):
    first = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("b", 5, "z"), (None, 1, None)], SCHEMA)
    second = spark.createDataFrame([("a", 2, "new"), ("b", 4, "late"), ("c", 1, "c")], SCHEMA)
    table.upsert(first, "stream", 0, latest)
    table.upsert(second, "stream", 1, latest)
    expected = contents(table)
    assert {r[2] for r in expected} >= {"new", "z", "c"} and len(expected) == 3
    began_before = table.read()
    table.upsert(second, "stream", 1, latest)
    table.upsert(spark.createDataFrame([], SCHEMA), "stream", 2, latest)
    assert contents(table) == expected
    table.upsert(spark.createDataFrame([("a", 3, "newest")], SCHEMA), "another stream", 0, latest)
    assert sorted(map(tuple, began_before.collect()), key=str) == expected != contents(table)


def test_a_stop_before_the_record_loses_and_doubles_nothing(spark, table, monkeypatch):
    def keep(rows):
        return rows

    table.upsert(spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], SCHEMA), "stream", 0, keep)
    more = spark.createDataFrame([("a", 2, "z"), ("c", 2, "w")], SCHEMA)
    before = contents(table)
    with monkeypatch.context() as stopped:
        stopped.setattr(KeyedTable, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            table.upsert(more, "stream", 1, keep)
    assert contents(table) == before
    table.upsert(more, "stream", 1, keep)
    assert contents(table) == sorted([*before, ("a", 2, "z"), ("c", 2, "w")], key=str)


def test_two_writers_at_once(spark, table, monkeypatch):
    rows = spark.createDataFrame([("a", 1, "x")], SCHEMA)
    table.upsert(rows, "one", 0, lambda r: r)
    old = table.state()
    table.upsert(rows, "two", 0, lambda r: r)
    monkeypatch.setattr(KeyedTable, "state", lambda self: old)
    with pytest.raises(ConcurrentWriteError):
        table.upsert(rows, "three", 0, lambda r: r)
    assert len([n for n in layers.list_names(spark, table.path) if n.startswith("state-")]) == 2
