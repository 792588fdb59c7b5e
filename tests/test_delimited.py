"""Delimited files with a header, each one file or a folder of parts."""

from __future__ import annotations

import pytest

from edulake.operators.shape import SchemaMismatchError
from edulake.sources.delimited import read_by_header


def test_folders_of_parts_read_like_files(spark, tmp_path):
    (tmp_path / "2018").mkdir()
    (tmp_path / "2018" / "a.CSV").write_text("x|y\n01|\n02| b\n")
    parts = tmp_path / "2019" / "a.CSV"
    parts.mkdir(parents=True)
    (parts / "part-00000.csv").write_text("y|x\nc|03\n")
    (parts / "part-00001.csv").write_text("y|x\nd|04\n")
    found = read_by_header(spark, str(tmp_path), ["2018/a.CSV", "2019/a.CSV"], layout=["x", "y"])
    assert sorted(map(tuple, found.collect())) == [
        ("2018/a.CSV", "01", None), ("2018/a.CSV", "02", " b"), ("2019/a.CSV", "03", "c"), ("2019/a.CSV", "04", "d"),
    ]
    with pytest.raises(SchemaMismatchError):
        read_by_header(spark, str(tmp_path), ["2019/a.CSV"], layout=["x", "z"])


def test_part_with_another_header_is_refused(spark, tmp_path):
    parts = tmp_path / "a.CSV"
    parts.mkdir()
    (parts / "part-00000.csv").write_text("x|y\n1|2\n")
    (parts / "part-00001.csv").write_text("y|x\n1|2\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_by_header(spark, str(tmp_path), ["a.CSV"]).collect()
