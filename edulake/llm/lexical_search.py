"""Ranked search of whole texts for the terms of many queries, without an index of the texts.

1. The distinct terms of all items form one automaton. Each stands between guards, so that it is
   found as a whole word only.
2. One scan of the texts runs the automaton over them and gives each document's term frequencies.
   They are written to a table, which the statistics of the whole corpus follow from.
3. Scores need only that table. Every occurrence of a term leads to the items that hold it.

Items are taken in blocks with a bounded number of terms, as every task holds the automaton.

A term is a run of ASCII letters and digits and of any characters beyond ASCII; only A to Z are lower-cased.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edulake.lake import checkpoint_root
from edulake.llm.batches import as_bytes, chunks, read_documents
from edulake.llm.vectors import best_columns
from edulake.sources.raw import read_raw

BEST = 50
#: Terms of the items that one scan looks for, repeats in other items included.
BLOCK_TERMS = 1_000_000
#: Pairs of an item and a document that are scored at once.
SCORED_AT_ONCE = 2_000_000

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

FREQUENCIES = "doc_id long, n_terms long, terms array<int>, counts array<long>"


def item_terms(text: Column) -> Column:
    """The distinct terms of a text."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0)))


def guarded_automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Finds each term, by its number, where it stands between spaces.

    It reads UTF-8 bytes as one character each, as :func:`guarded` gives them.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, term in enumerate(terms):
        automaton.add_word(f" {term} ".encode().decode("latin-1"), number)
    automaton.make_automaton()
    return automaton


def guarded(text: bytes) -> bytes:
    """The text with a space for every character that belongs to no term, and around it."""
    return b" " + text.translate(_TERM_BYTES) + b" "


def term_frequencies(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per row of ``docs``: all its terms counted, and how often it holds each of ``terms``, by number."""
    shared = docs.sparkSession.sparkContext.broadcast(guarded_automaton(terms))
    n = len(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for part in chunks(batches):
            texts = list(map(guarded, as_bytes(part["text"])))
            found = [[number for _, number in automaton.iter(t.decode("latin-1"))] for t in texts]
            owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, found), dtype=np.int64, count=len(texts)))
            held, counts = np.unique(owner * n + np.fromiter(chain.from_iterable(found), dtype=np.int64, count=len(owner)), return_counts=True)
            cuts = pa.array(np.searchsorted(held, np.arange(len(texts) + 1) * n), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(values, kind)) for values, kind in ((held % n, pa.int32()), (counts, pa.int64()))]
            yield pa.record_batch([part["doc_id"], pa.array([len(t.split()) for t in texts], pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FREQUENCIES)


def _scored(frequencies: DataFrame, weights: np.ndarray, holders: list[list[int]], n_items: int, n_docs: int, n_terms: int, best: int) -> DataFrame:
    """``item`` (by number), ``doc_id`` and ``score`` of every document that may be among the ``best`` of an item."""
    sizes = np.array([len(h) for h in holders], dtype=np.int64)
    starts, items = np.cumsum(sizes) - sizes, np.fromiter(chain.from_iterable(holders), dtype=np.int64)

    def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Runs of rows with a bounded number of scores."""
        of_terms = np.concatenate([[0], np.cumsum(sizes[batch["terms"].flatten().to_numpy()])])
        load = np.diff(of_terms[np.concatenate([[0], np.cumsum(np.asarray(batch["terms"].value_lengths()))])]) + n_items
        cuts = np.flatnonzero(np.diff(np.cumsum(load) // SCORED_AT_ONCE, prepend=-1))
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), batch.num_rows]):
            yield batch.slice(a, b - a)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.ones(n_items, dtype=np.int64)
        for rows in (piece for batch in batches if batch.num_rows for piece in pieces(batch)):
            rows = rows.take(pa.array(np.argsort(rows["doc_id"].to_numpy(), kind="stable")))
            terms, tf = (rows[name].flatten().to_numpy() for name in ("terms", "counts"))
            doc = np.repeat(np.arange(rows.num_rows), np.asarray(rows["terms"].value_lengths()))
            length = 100 - 50 + 50 * rows["n_terms"].to_numpy() * n_docs // n_terms
            value = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * length[doc]))
            n = sizes[terms]
            item = items[np.repeat(starts[terms] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            scores = np.bincount(item * rows.num_rows + np.repeat(doc, n), weights=np.repeat(value, n), minlength=n_items * rows.num_rows)
            scores = scores.astype(np.int64).reshape(n_items, rows.num_rows)
            top = best_columns(scores, best)
            found = np.take_along_axis(scores, top, axis=1)
            item, place = np.nonzero(found >= reached[:, None])
            columns = [pa.array(item, pa.int32()), rows["doc_id"].take(pa.array(top[item, place])), pa.array(found[item, place])]
            yield pa.record_batch(columns, names=["item", "doc_id", "score"])
            if top.shape[1] == best:
                reached = np.maximum(reached, found.min(axis=1))

    known = frequencies.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    return known.mapInArrow(run, "item int, doc_id long, score long")


def _search_block(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    spark, numbers, names, holders = docs.sparkSession, {}, {}, []
    for item_id, term in items.collect():
        if numbers.setdefault(term, len(numbers)) == len(holders):
            holders.append([])
        holders[numbers[term]].append(names.setdefault(item_id, len(names)))
    id_type = items.schema["item_id"].dataType.simpleString()
    if not names:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    path = f"{checkpoint_root(spark)}/term-frequencies-{uuid.uuid4().hex}"
    term_frequencies(docs, list(numbers)).write.parquet(path)
    frequencies = spark.read.schema(FREQUENCIES).parquet(path)
    n_docs, n_terms = frequencies.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    df = np.zeros(len(numbers), dtype=np.int64)
    for term, count in frequencies.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], dtype=np.int64)
    found = _scored(frequencies, weights, holders, len(names), n_docs, n_terms or 1, best)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= best)
    named = spark.createDataFrame([(n, i) for i, n in names.items()], f"item int, item_id {id_type}")
    return ranked.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, best: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``best`` documents for each item by BM25 in whole numbers: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored.
    Every row of ``docs`` counts, also if repeated. A null or empty text has no terms. Documents without an id
    count toward the statistics but are no results. Rows of ``items`` with the same id are one item with the terms of all;
    a null id is one, too. Only scores above 0 count, and equal ones rank by ``doc_id``. Empty tables give no rows.
    """
    terms = items.select("item_id", F.explode(item_terms(F.col("text"))).alias("term")).distinct()
    blocks = max(1, -(-terms.count() // block_terms))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    return reduce(DataFrame.union, (_search_block(docs, terms.where(block == n), best) for n in range(blocks)))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return search(read_documents(spark, data_dir), read_raw(spark, data_dir, "benchmark"))
