"""Spreadsheet files (XLSX) as a table with one row per stored cell.

A workbook is a ZIP archive of XML parts. Spark deals the files to tasks. Each task reads a
workbook's list of shared texts, then streams its sheets cell by cell, so memory follows the file
and its texts, not the cells. Cell values are the stored texts: numbers keep the digits that the
file holds, and formula cells give their saved result.

The rows are what :mod:`edulake.sources.sheets` and the jobs for index and spending workbooks read.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from edulake.sources.delimited import relative_path
from edulake.sources.sheets import column_number

CELLS = "workbook string, sheet int, row_num int, col_num int, cell_ref string, cell_type string, formula string, value string"
BATCH_CELLS = 10_000

_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: How the format writes characters that XML cannot hold, such as ``_x000D_`` for a carriage return.
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_REFERENCE = re.compile("([A-Za-z]+)([0-9]+)")


def _name(element: ElementTree.Element) -> str:
    """The name of an element without its namespace, as files use several."""
    return element.tag.rsplit("}", 1)[-1]


def _text(element: ElementTree.Element) -> str:
    """The text of a shared or inline text, its formatted runs joined, without pronunciation hints."""
    runs = [t.text or "" for part in element for t in ([part] if _name(part) == "t" else part if _name(part) == "r" else []) if _name(t) == "t"]
    return _unescaped("".join(runs))


def _unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def _elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[ElementTree.Element]:
    """The elements called ``name``, each dropped after its use."""
    with archive.open(part) as stream:
        parents = []
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if _name(element) == name:
                yield element
                if parents:
                    parents[-1].remove(element)


def _sheet_parts(archive: zipfile.ZipFile) -> tuple[list[str], str | None]:
    """The parts that hold the sheets, in the workbook's own order, and the one with shared texts."""
    relations = lambda part: {r.get("Id"): r for r in _elements_kept(archive, part)}
    rels = lambda part: posixpath.join(posixpath.dirname(part), "_rels", posixpath.basename(part) + ".rels")
    resolve = lambda base, r: posixpath.normpath(posixpath.join("/" + posixpath.dirname(base), r.get("Target")))[1:]
    book = next(resolve("", r) for r in relations("_rels/.rels").values() if r.get("Type").endswith("/officeDocument"))
    found = relations(rels(book))
    texts = next((resolve(book, r) for r in found.values() if r.get("Type").endswith("/sharedStrings")), None)
    sheets = [s.get(_RELATION) or next(v for k, v in s.attrib.items() if k.endswith("}id")) for s in _elements(archive, book, "sheet")]
    return [resolve(book, found[s]) for s in sheets], texts


def _elements_kept(archive: zipfile.ZipFile, part: str) -> list[ElementTree.Element]:
    return list(ElementTree.fromstring(archive.read(part)))


def workbook_cells(content: bytes) -> Iterator[tuple]:
    """``sheet``, ``row_num``, ``col_num``, ``cell_ref``, ``cell_type``, ``formula`` and ``value`` of every stored cell.

    A cell without an address follows the one before it. A cell that shares another's formula
    without repeating its text has none.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts, texts_part = _sheet_parts(archive)
        texts = [_text(e) for e in _elements(archive, texts_part, "si")] if texts_part else []
        for sheet, part in enumerate(parts):
            row = 0
            for line in _elements(archive, part, "row"):
                row, column = int(line.get("r", row + 1)), 0
                for cell in line:
                    place = _REFERENCE.fullmatch(cell.get("r", ""))
                    column = column_number(place[1]) if place else column + 1
                    kind, fields = cell.get("t"), {_name(f): f for f in cell}
                    value, formula = fields.get("v"), fields.get("f")
                    if kind == "inlineStr":
                        value = _text(fields["is"]) if "is" in fields else None
                    elif value is not None:
                        value = value.text or ""
                        value = texts[int(value)] if kind == "s" else _unescaped(value) if kind == "str" else value
                    yield sheet, row, column, place[0] if place else f"{column_letters(column)}{row}", kind, formula.text if formula is not None else None, value


def column_letters(number: int) -> str:
    """The letters of a 1-based column number: 1 is ``A``, 87 is ``CI``."""
    letters = ""
    while number:
        number, rest = divmod(number - 1, 26)
        letters = chr(65 + rest) + letters
    return letters


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.int32() if t == "int" else pa.string()) for n, t in (f.split() for f in CELLS.split(", "))])
    for batch in batches:
        for workbook, content in zip(batch["workbook"], batch["content"]):
            try:
                cells = workbook_cells(memoryview(content.as_buffer()))
                while rows := list(islice(cells, BATCH_CELLS)):
                    columns = [[workbook.as_py()] * len(rows), *zip(*rows)]
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            except (zipfile.BadZipFile, ElementTree.ParseError, KeyError, StopIteration) as damage:
                raise ValueError(f"{workbook} is not a readable workbook: {damage!r}") from damage


def read_workbooks(spark: SparkSession, root: str, pattern: str = "*.xlsx") -> DataFrame:
    """All cells of the workbooks below ``root``; ``workbook`` is the path from there."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(root)
    return files.select(relative_path(files["path"], spark, root).alias("workbook"), "content").mapInArrow(_read, CELLS)
