"""Lake settings: root, database, format and checkpoint folder from the session."""

from __future__ import annotations

from edulake.lake import DATABASE_SETTING, FORMAT_SETTING, ROOT_SETTING, Lake, checkpoint_root, default_lake, scratch_lake


def test_lake_follows_session_settings(spark):
    lake = default_lake(spark)
    assert lake.root == spark.conf.get(ROOT_SETTING)
    assert lake.fmt == spark.conf.get(FORMAT_SETTING, "parquet")
    assert lake.database == (spark.conf.get(DATABASE_SETTING, None) or None)
    assert lake.path("silver", "t") == f"{lake.root.rstrip('/')}/silver/t"


def test_table_names_and_children():
    lake = Lake(root="/data/lake/", database="edu")
    assert lake.table_name("IDEB") == "edu.IDEB"
    assert Lake(root="/x").table_name("IDEB") == "IDEB"
    child = lake.child("trial")
    assert child.root == "/data/lake/trial" and child.database == "edu"


def test_scratch_lakes_are_fresh_and_below_the_lake(spark):
    a, b = scratch_lake(spark, "p"), scratch_lake(spark, "p")
    assert a.root != b.root and a.root.startswith(default_lake(spark).root)


def test_checkpoint_folder_comes_from_the_session(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
