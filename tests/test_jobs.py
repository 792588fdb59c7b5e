"""Job runs: stopping after a write, resuming from recorded progress."""

from __future__ import annotations

import pytest

from edulake.datasets import higher_ed as he
from edulake.lake import Lake, scratch_lake
from edulake.operators.quality import fingerprint
from edulake.plans.higher_ed import higher_ed_job
from edulake.plans.job import run_job
from edulake.sinks.layers import read_path


def _tables(spark, ctx):
    return {w.name.split(".")[-1]: fingerprint(spark.table(w.name) if w.kind == "catalog" else read_path(spark, w.path)) for w in ctx.written}


def test_rerun_on_fewer_files_keeps_no_rows_of_the_others(spark, sf0001):
    lake = Lake(root=scratch_lake(spark, "withdrawn").root, database="withdrawn_files")
    records = spark.read.parquet(f"{sf0001}/faculty_records.parquet")
    last = records.filter("source_file like '%2019%'")
    run_job(spark, higher_ed_job(he.FACULTY), {"faculty_records": records}, lake)
    gold, _ = run_job(spark, higher_ed_job(he.FACULTY), {"faculty_records": last}, lake)
    assert 0 < gold.count() == last.count() < records.count()
