"""Benchmark passages inside training documents, found by winnowing.

Both sides are cut into words. Of every 9 consecutive 5-word grams, the one with the
smallest hash becomes a fingerprint, so any span of 13 words that two texts share gives
both the same fingerprint at the same place. Fingerprints are joined, and each match is
extended: the words around it are compared to find which whole windows agree.

An item shorter than a window counts as one window of its own length. A span of ``n``
words is sure to share a fingerprint when gram length plus grams compared is ``n + 1``,
so the grams of such an item are as long as the item, and all are kept.

Matches are checked word by word. All steps are built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.batches import read_documents, saved
from edulake.sources.raw import read_raw

WINDOW_WORDS = 13
GRAM_WORDS = 5
#: A document is contaminated when at least one word in so many is part of a benchmark window.
HIT_SHARE = 20

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay. The built-in ``lower`` does just that, faster, when all is ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and all other non-ASCII characters; none for a null text."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def _gram_words(window: int) -> int:
    return GRAM_WORDS if window == WINDOW_WORDS else window


def _combine_runs(texts: DataFrame, column: str, length: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """``texts`` with each element of an array combined with the ``length - 1`` after it.

    Each step doubles the run that an element stands for; the last one may overlap.
    """
    covered = 1
    while covered < length:
        shift = min(covered, length - covered)
        later = F.slice(column, shift + 1, F.size(column))
        texts = texts.withColumn(column, F.zip_with(column, later, combine))
        covered += shift
    return texts


def fingerprints(texts: DataFrame, window: int) -> DataFrame:
    """One row per fingerprint of each row's array of ``words``.

    Replaces ``words`` by ``gram`` (the hash), ``place`` (its first word, from 1), ``around``
    (the words that windows over the gram can hold) and ``before`` (how many of these come
    before the gram).
    """
    gram = _gram_words(window)
    side = window - gram
    rest = [c for c in texts.columns if c != "words"]
    hashed = texts.select(*rest, "words", F.transform("words", lambda w: F.xxhash64(w)).alias("grams"))
    hashed = _combine_runs(hashed, "grams", gram, lambda a, b: F.xxhash64(a, b))
    if side:
        hashed = _combine_runs(hashed.withColumn("least", F.col("grams")), "least", side, lambda a, b: F.least(a, b))
    # One row per window; the outer form keeps Spark from splitting the text again for a filter.
    n = F.size("words")
    starts = F.when(n >= window, F.sequence(F.lit(1), n - window + 1))
    at = hashed.select("*", F.explode_outer(starts).alias("start")).where("start is not null")
    of = lambda k: F.get("grams", F.col("start") - 1 + k)
    if side:
        # A window brings a new fingerprint if the one before lost its own or the last gram is the smallest.
        at = at.withColumns({"kept": F.get("least", F.col("start") - 1), "lost": of(-1), "last": of(side)})
        at = at.where("start = 1 or lost <= kept or last < kept").withColumn("gram", F.least("kept", "last"))
        at = at.withColumn("place", F.coalesce(*(F.when(of(k) == F.col("gram"), F.col("start") + k) for k in range(side + 1))))
    else:
        at = at.select("*", of(0).alias("gram"), F.col("start").alias("place"))
    first = F.greatest(F.col("place") - side, F.lit(1))
    return at.select(*rest, "gram", "place", F.slice("words", first, F.col("place") + window - first).alias("around"), (F.col("place") - first).alias("before"))


def _agreeing(window: int) -> Callable[[Column], Column]:
    """Whether the windows agree that begin ``shift`` words before a shared gram."""

    def agree(shift: Column) -> Column:
        from_gram = lambda words, before: F.slice(words, F.greatest(F.col(before) - shift + 1, F.lit(1)), window)
        ours, theirs = from_gram("around", "before"), from_gram("item_around", "item_before")
        return (shift <= F.col("before")) & (shift <= F.col("item_before")) & (F.size(ours) == window) & (ours == theirs)

    return agree


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Places in ``docs`` of whole benchmark windows.

    Columns: ``doc_id``, ``text_hash``, ``item_id``, and ``first`` and ``last`` word of the
    window (from 1). A row can appear more than once, and windows can overlap.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    lengths = sorted({r.window for r in items.select(length.alias("window")).distinct().collect()} - {0})
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    found = docs.sparkSession.createDataFrame([], "doc_id long, text_hash long, item_id long, first int, last int")
    for window in lengths:
        theirs = fingerprints(items.where(length == window), window)
        theirs = theirs.select("item_id", "gram", F.col("around").alias("item_around"), F.col("before").alias("item_before"))
        both = fingerprints(texts, window).join(theirs, "gram")

        # The outer form keeps the comparison behind the join, where few rows are left.
        shift = F.explode_outer(F.filter(F.sequence(F.lit(0), F.lit(window - _gram_words(window))), _agreeing(window)))
        shared = both.select("doc_id", "text_hash", "item_id", "place", shift.alias("shift")).where("shift is not null")
        first = F.col("place") - F.col("shift")
        found = found.union(shared.select("doc_id", "text_hash", "item_id", first.alias("first"), (first + window - 1).alias("last")))
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its words that are part of benchmark windows.

    Columns: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``n_items`` and ``item_ids``
    (sorted as text) of the items found, and ``contaminated``. Null and empty texts have no
    words; repeated rows stay; a null ``item_id`` marks words but is not counted as an item.
    """
    row = ["doc_id", "text_hash"]
    hits = saved(benchmark_hits(docs, benchmark).distinct())
    words = hits.select(*row, "first", "last").distinct().select(*row, F.explode(F.sequence("first", "last")).alias("word"))
    words = words.distinct().groupBy(*row).agg(F.count("*").alias("n_hit"))
    items = hits.groupBy(*row).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    for part in (words, items):
        part = part.toDF("_id", "_hash", part.columns[2])
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
        counted = counted.join(part, same, "left").drop("_id", "_hash")
    n_hit, item_ids = F.coalesce("n_hit", F.lit(0)), F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.select(
        *row,
        "n_words",
        n_hit.alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        item_ids.alias("item_ids"),
        ((n_hit > 0) & (HIT_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents.

    Null and empty texts and repeated rows stay unless contaminated, an empty benchmark drops nothing,
    and other columns keep their values whatever their names.
    """
    bad = contamination(docs, benchmark).where("contaminated").select("doc_id", "text_hash")
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return docs.select(F.struct("*").alias("row")).join(bad, same, "left_anti").select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found."""
    found = contamination(read_documents(spark, data_dir), read_raw(spark, data_dir, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")
