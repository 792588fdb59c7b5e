"""Layer writes: replacement while others read, schema checks, batch replacement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edulake.lake import scratch_lake
from edulake.operators.shape import SchemaMismatchError
from edulake.sinks import layers


def test_a_table_can_be_replaced_by_its_own_rows(spark, sf0001):
    lake = scratch_lake(spark, "self-overwrite")
    layers.overwrite_layer(spark.read.parquet(f"{sf0001}/survey_payloads.parquet"), lake, "bronze", "p")
    stored = layers.read_layer(spark, lake, "bronze", "p")
    good = stored.filter(F.col("http_status") == 200)
    n, n_good = stored.count(), good.count()
    layers.overwrite_layer(good, lake, "bronze", "p")
    assert layers.read_layer(spark, lake, "bronze", "p").count() == n_good < n


def test_an_open_reader_finishes_after_the_table_is_replaced(spark):
    lake = scratch_lake(spark, "open-reader")
    layers.publish_table(spark.range(5), lake, "reopened_table")
    by_path, by_name = layers.read_layer(spark, lake, "gold", "reopened_table"), spark.table("reopened_table")
    layers.publish_table(spark.range(7), lake, "reopened_table")
    assert (by_path.count(), by_name.count()) == (5, 5)
    assert layers.read_layer(spark, lake, "gold", "reopened_table").count() == spark.table("reopened_table").count() == 7


def test_a_write_that_stops_halfway_leaves_the_table(spark):
    lake = scratch_lake(spark, "half-written")
    layers.publish_table(spark.range(5), lake, "kept_table")
    failing = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        layers.publish_table(failing, lake, "kept_table")
    # Files of a version that never got its schema file, as a stopped process leaves them.
    spark.range(3).write.parquet(layers.new_version(lake.path("gold", "kept_table")))
    assert layers.read_layer(spark, lake, "gold", "kept_table").count() == spark.table("kept_table").count() == 5


def test_append_with_other_schema_is_refused(spark):
    lake = scratch_lake(spark, "append-schema")
    a = spark.createDataFrame([("2017", 1)], "y string, v long")
    layers.append_layer(a, lake, "bronze", "t", batch_col="y")
    b = spark.createDataFrame([("2018", 1)], "y string, v int")
    with pytest.raises(SchemaMismatchError):
        layers.append_layer(b, lake, "bronze", "t", batch_col="y")
    assert layers.read_layer(spark, lake, "bronze", "t").count() == 1


def test_batch_rewrite_replaces_only_its_batch(spark):
    lake = scratch_lake(spark, "batches")
    rows = [("2017", 1), ("2017", 1), ("2018", 2), ("000000", 3)]
    df = spark.createDataFrame(rows, "y string, v long")
    for y in ("2017", "2018", "000000"):
        layers.append_layer(df.filter(F.col("y") == y), lake, "bronze", "t", batch_col="y")
    layers.append_layer(df.filter(F.col("y") == "2018"), lake, "bronze", "t", batch_col="y")
    back = layers.read_layer(spark, lake, "bronze", "t")
    assert back.schema.simpleString() == "struct<y:string,v:bigint>"
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_publish_replaces_schema(spark):
    lake = scratch_lake(spark, "publish")
    layers.publish_table(spark.createDataFrame([(1, "a")], "a int, b string"), lake, "replaced_table")
    layers.publish_table(spark.createDataFrame([("x",)], "c string"), lake, "replaced_table")
    assert spark.table("replaced_table").columns == ["c"]


def test_partitions_keep_their_text_and_prune_by_name(spark):
    lake = scratch_lake(spark, "publish-parts")
    rows = [("2017", 1), ("000000", 2), (None, 3)]
    layers.publish_table(spark.createDataFrame(rows, "y string, v long"), lake, "parts_table", partition_by=["y"])
    assert {(r.y, r.v) for r in spark.table("parts_table").collect()} == set(rows)
    assert spark.table("parts_table").filter("y = '000000'").collect()[0].v == 2


def test_a_partitioned_write_sorts_only_rows_of_many_folders(spark):
    lake = scratch_lake(spark, "unsorted")
    rows = spark.range(0, 4000, 1, 1).selectExpr("id", "id % 40 AS part")  # more folders than are written side by side
    path = layers.overwrite_layer(rows, lake, "bronze", "t", partition_by=["part"])
    assert int(spark.conf.get(layers.OPEN_FILES_SETTING)) == layers.OPEN_FILES
    stored = layers.read_path(spark, path)
    assert sorted(map(tuple, stored.collect())) == [(i, i % 40) for i in range(4000)]
