"""Delimited files inside archives."""

from __future__ import annotations

import io
import zipfile

import pytest

from edulake.operators.shape import SchemaMismatchError
from edulake.sources.archived_files import read_archived_files, record_parts


def made_up_archive(members: dict[str, str | bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return out.getvalue()


FIRST = 'id|name|note\n1| padded |"a|b"\n2|"say ""x"""|"two\nlines"\n3||"\r"\n'
OTHER = '﻿note|id|name\r\n"carriage\r\nreturn"|4|é\r\nlast|5|no line end'


@pytest.fixture
def archives(tmp_path):
    deep = made_up_archive({"x/C.CSV": "id|name|note\n6|deep|z\n", "x/c.csv": "id\n9\n"})
    inner = made_up_archive({"B.CSV": OTHER, "further.ZIP": deep, "../up.CSV": FIRST, "/root.CSV": FIRST, "empty.CSV": "id|name|note\n"})
    (tmp_path / "in" / "2018").mkdir(parents=True)
    (tmp_path / "in" / "one.zip").write_bytes(made_up_archive({"d/": "", "d/A.CSV": FIRST, "d/A.pdf": "no", "extra.csv": "no"}))
    (tmp_path / "in" / "2018" / "two.zip").write_bytes(made_up_archive({"inner.zip": inner, "A.CSV": FIRST.replace("1|", "7|")}))
    return tmp_path


EXPECTED = [
    ("one/d/A.CSV", "1", " padded ", "a|b"),
    ("one/d/A.CSV", "2", 'say "x"', "two\nlines"),
    ("one/d/A.CSV", "3", None, "\r"),
    ("2018/two/inner/B.CSV", "4", "é", "carriage\r\nreturn"),
    ("2018/two/inner/B.CSV", "5", "no line end", "last"),
    ("2018/two/inner/further/x/C.CSV", "6", "deep", "z"),
    ("2018/two/A.CSV", "7", " padded ", "a|b"),
    ("2018/two/A.CSV", "2", 'say "x"', "two\nlines"),
    ("2018/two/A.CSV", "3", None, "\r"),
]


@pytest.mark.parametrize("part_bytes", [1 << 20, 5])
def test_all_records_of_all_archives(spark, archives, part_bytes):
    rows = read_archived_files(spark, str(archives / "in"), str(archives / "work"), columns=["id", "name", "note"], part_bytes=part_bytes)
    found = [(r.source_file, r.id, r.name, r.note) for r in rows.collect()]
    assert sorted(found, key=str) == sorted(EXPECTED, key=str)
    assert not [p for p in archives.rglob("*") if "unfinished" in p.name or p.name == "up.CSV"]


def test_missing_columns(spark, archives):
    with pytest.raises(SchemaMismatchError):
        read_archived_files(spark, str(archives / "in"), str(archives / "work"), columns=["id", "age"])


def test_no_archives(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert read_archived_files(spark, str(tmp_path / "in"), str(tmp_path / "work"), columns=["id"]).collect() == []


def test_parts_hold_whole_records():
    text = b'1|"a\nb"\n2|c\n3|"d ""\n"" e"\n4|f'
    for size in range(1, 40):
        parts = list(record_parts(io.BytesIO(text), max(size, 4)))
        assert b"".join(parts) == text
        assert all(p.count(b'"') % 2 == 0 for p in parts)
    with pytest.raises(ValueError, match="quote missing"):
        list(record_parts(io.BytesIO(b'"' + b"x\n" * 100), 10))
