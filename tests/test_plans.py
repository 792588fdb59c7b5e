"""Physical plans: native expressions only, pruned scans, pushed filters."""

from __future__ import annotations

import pytest
from edulake.sources.raw import read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_code_filter_reaches_the_scan(spark, sf0001):
    df = read_raw(spark, sf0001, "survey_payloads").filter("table_code = 7140").select("request_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(table_code), EqualTo(table_code,7140)]" in plan
