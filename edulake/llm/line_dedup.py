"""Removal of passages that repeat within or across documents.

Texts are cut into units: lines, and the sentences in them. A unit is normalised (lower
case, single spaces) and hashed. Of all units with the same digest the earliest stays: the
one in the smallest ``doc_id``, then the first in the text. The others are repeats.

A line that repeats an earlier line is removed whatever its length. Short sentences inside
lines repeat by chance, so a run of neighbouring ones is removed only if it has at least
``MIN_WORDS`` words in all. The spans removed are kept as places in the
original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.batches import as_texts, chunks, read_documents

MIN_WORDS = 10

#: A sentence or the rest of a line, with the marks and white space after it.
_UNIT = re.compile(r"[^\n.!?]+[.!?]*\s*|[.!?]+\s*|\s+")


#: Seeds of the digests, so that lines are compared with lines only.
_SENTENCE, _LINE = 0, 1


def _hashed(unit: str, kind: int) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(unit.lower().split()), kind)


def _lines(sentences: list[str]) -> list[tuple[int, int]]:
    """The first sentence of each line and the one after its last."""
    ends = [n for n, s in enumerate(sentences, 1) if "\n" in s or n == len(sentences)]
    return list(zip([0, *ends], ends))


def _digests(text: str) -> tuple[list[bytes], list[int]]:
    """Digests and numbers of a text's units: its sentences, and after them its lines. Blank lines have none."""
    sentences = _UNIT.findall(text)
    lines = [(n, line) for n, (a, b) in enumerate(_lines(sentences), len(sentences)) if (line := "".join(sentences[a:b])).strip()]
    return [*(_hashed(s, _SENTENCE) for s in sentences), *(_hashed(line, _LINE) for _, line in lines)], [*range(len(sentences)), *(n for n, _ in lines)]


def hashed_units(docs: DataFrame) -> DataFrame:
    """``high`` and ``low`` (the digest), ``doc_id``, ``text_hash`` and ``unit`` (its number in the text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            units = [_digests(t) for t in as_texts(part["text"])]
            digests = np.frombuffer(b"".join(d for found, _ in units for d in found), dtype="<i8").reshape(-1, 2)
            owner = pa.array(np.repeat(np.arange(len(units)), [len(numbers) for _, numbers in units]))
            number = np.fromiter((n for _, numbers in units for n in numbers), dtype=np.int32, count=len(owner))
            columns = [pa.array(digests[:, 0]), pa.array(digests[:, 1]), part["doc_id"].take(owner), part["text_hash"].take(owner), pa.array(number)]
            yield pa.record_batch(columns, names=["high", "low", "doc_id", "text_hash", "unit"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "high long, low long, doc_id long, text_hash long, unit int")


def repeated_units(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``units``: the numbers of the units that an earlier one repeats.

    Equal rows count as one document here.
    """
    units = hashed_units(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "unit")
    first = units.groupBy("high", "low").agg(F.min(rank).alias("first"), F.max(rank).alias("last")).where("first <> last").drop("last")
    later = units.join(first, ["high", "low"]).where(rank != F.col("first"))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set("unit").alias("units"))


def remove_units(text: str, repeated: set[int]) -> tuple[str, list[tuple[int, int]], int]:
    """``text`` without repeated lines and long runs of repeated sentences, the spans removed, and its number of sentences."""
    units = [m.span() for m in _UNIT.finditer(text)]
    gone = set()
    if repeated:
        for n, (a, b) in enumerate(_lines([text[a:b] for a, b in units]), len(units)):
            if n in repeated:
                gone.update(range(a, b))
    for is_repeat, run in groupby(range(len(units)), repeated.__contains__):
        numbers = list(run)
        if is_repeat and len(text[units[numbers[0]][0] : units[numbers[-1]][1]].split()) >= MIN_WORDS:
            gone.update(numbers)
    spans = []
    for is_gone, run in groupby(range(len(units)), gone.__contains__):
        numbers = list(run)
        if is_gone:
            spans.append((units[numbers[0]][0], units[numbers[-1]][1]))
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]]), spans, len(units)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its text after removal.

    Columns: ``doc_id``, ``text``, ``n_units``, ``n_removed`` (characters) and ``removed``, the
    ``start`` and ``end`` of each span in the original text. A null text stays null. Equal rows
    are copies of one document and keep the same text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            found = [remove_units(t or "", set(u or ())) for t, u in zip(part["text"].to_pylist(), part["units"].to_pylist())]
            texts = [None if given is None else text for given, (text, _, _) in zip(part["text"].to_pylist(), found)]
            columns = [
                part["doc_id"],
                pa.array(texts, pa.string()),
                pa.array([n for _, _, n in found], pa.int64()),
                pa.array([sum(b - a for a, b in spans) for _, spans, _ in found], pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans, _ in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ]
            yield pa.record_batch(columns, names=["doc_id", "text", "n_units", "n_removed", "removed"])

    repeats = repeated_units(docs).toDF("_id", "_hash", "units")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    rows = docs.select("doc_id", "text").join(repeats, same, "left").select(F.col("doc_id").cast("long"), "text", "units")
    return rows.mapInArrow(run, "doc_id long, text string, n_units long, n_removed long, removed array<struct<start: long, end: long>>")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return drop_repeated_passages(read_documents(spark, data_dir))
