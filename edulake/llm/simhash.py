"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; near copies differ in few of them. To find all
pairs of fingerprints within ``MAX_BITS`` bits:

1. Cut each fingerprint into 32 segments of two bits and count the set bits of each.
   The Manhattan distance between two such vectors is never more than the number of
   differing bits.
2. Join the vectors on a grid. The segments form ``GROUPS`` groups. Vectors at distance three
   or less differ in at most three groups, so they share a cell in at least one of the ways to
   choose all groups but three.
3. Keep pairs within the Manhattan distance, then compare the bits themselves.

Equal fingerprints are joined as one, however many documents have them. The number of
fingerprints within three bits of another is bounded (43,744), whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.batches import as_bytes, chunks, read_documents, saved
from edulake.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

SEGMENTS = 32
#: Six groups place each fingerprint in 20 cells, and unrelated ones share a cell about 3 times in a million pairs.
#: Twelve place it in 220 cells and compare some 200 times fewer pairs, which pays from about a hundred million
#: fingerprints on. The pairs found are the same.
GROUPS = 6
_EVEN_BITS = 0x5555555555555555
_BYTE_LOWS = np.uint64(0x0101010101010101)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _shingle_hashes(text: bytes, words: int) -> list[int]:
    found = text.lower().split()
    if len(found) > words:
        shingles = map(b" ".join, zip(*(found[k:] for k in range(words))))
    else:
        shingles = [b" ".join(found)] if found else []
    return list(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles))


def fingerprints(texts: list[bytes], words: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprint of each text: a bit is set if more than half the shingle hashes set it.

    Shingles are runs of ``words`` lower-cased words, repeats included; a shorter text is
    one shingle, and a text without words has fingerprint zero.
    """
    hashes = [_shingle_hashes(t, words) for t in texts]
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    result = np.zeros(len(texts), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return result
    flat = np.fromiter((h for row in hashes for h in row), dtype=np.uint64, count=int(sizes.sum()))
    sizes = sizes[filled]
    # Eight bits are counted at once in the bytes of a word, in runs that no byte overflows.
    runs = -(-sizes // 255)
    first_run = np.cumsum(runs) - runs
    cuts = np.repeat(np.cumsum(sizes) - sizes - 255 * first_run, runs) + 255 * np.arange(runs.sum())
    bits = np.zeros(len(filled), dtype=np.uint64)
    for low in range(8):
        sums = np.add.reduceat((flat >> np.uint64(low)) & _BYTE_LOWS, cuts)
        counts = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        for byte in range(8):
            bits |= (2 * counts[:, byte] > sizes).astype(np.uint64) << np.uint64(8 * byte + low)
    result[filled] = bits
    return result


def fingerprint_documents(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (as a signed long) of every row.

    A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            prints = pa.array(fingerprints(as_bytes(part["text"]), words).view(np.int64))
            yield pa.record_batch([part["doc_id"], part["text_hash"], prints], names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def segment_counts(fingerprint: Column) -> Column:
    """The set bits of each two-bit segment, in unary: 0 as 00, 1 as 01 and 2 as 11.

    So the Manhattan distance of two vectors is the number of bits in which these differ.
    """
    low, high = fingerprint.bitwiseAND(F.lit(_EVEN_BITS)), F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(_EVEN_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _grid_masks(n_groups: int) -> list[int]:
    """The bits of the segments in each choice of all groups but ``MAX_BITS``."""
    cuts = [round(SEGMENTS * g / n_groups) for g in range(n_groups + 1)]
    groups = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(groups, n_groups - MAX_BITS)]


def near_pairs(prints: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct longs in ``fingerprint`` that differ in at most ``MAX_BITS`` bits.

    A pair can appear more than once. ``groups``, from 4 to 32, sets how fine the grid is (see :data:`GROUPS`).
    """
    points = prints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
    cell = F.explode(F.array(*(F.struct(F.lit(n).alias("way"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell")) for n, m in enumerate(_grid_masks(groups)))))
    placed = points.select("fingerprint", "counts", cell.alias("at")).select("at.way", "at.cell", "fingerprint", "counts")
    one, two = placed.alias("one"), placed.alias("two")
    apart = lambda name: F.bit_count(F.col(f"one.{name}").bitwiseXOR(F.col(f"two.{name}")))
    near = (
        (F.col("one.way") == F.col("two.way"))
        & (F.col("one.cell") == F.col("two.cell"))
        & (F.col("one.fingerprint") < F.col("two.fingerprint"))
        & (apart("counts") <= MAX_BITS)
        & (apart("fingerprint") <= MAX_BITS)
    )
    return one.join(two, near).select(F.col("one.fingerprint").alias("a"), F.col("two.fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, groups: int = GROUPS) -> DataFrame:
    """Every row of ``docs`` with its group of near copies.

    Columns: ``doc_id``, ``text_hash``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``doc_id`` that links reach, the document itself included. Documents without
    words link to each other, and to others with few bits set. Repeated rows stay. A null ``doc_id``
    never names a group; a group without any other has a null ``component_id``.
    """
    prints = saved(fingerprint_documents(docs, words))
    points = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_pairs(points, groups)).withColumnRenamed("node", "fingerprint")
    grouped = points.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id"
    )


def _row_hash(text_hash: Column | str) -> Column:
    return F.xxhash64(F.col("doc_id").isNull(), text_hash)


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, groups: int = GROUPS) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest
    ``doc_id``, then the smallest text hash. Rows with a null ``doc_id`` come last."""
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    found = near_duplicates(docs, words, groups)
    group = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    kept = found.groupBy("component_id", group.alias("unnamed_group")).agg(F.min(rank).alias("kept"))
    kept = kept.select("kept.*").select(F.coalesce("doc_id", F.lit(0)).alias("kept_id"), _row_hash("text_hash").alias("kept_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("kept_id"), _row_hash(F.xxhash64("text")).alias("kept_hash"))
    # The join and the removal of repeated rows share one shuffle of the texts.
    return rows.join(kept, ["kept_id", "kept_hash"], "left_semi").dropDuplicates(["kept_id", "kept_hash"]).select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-copy group of every document."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
