"""Vectors as short codes, from codebooks that stay with their members while they are trained.

A vector is cut into equal parts. Each part is coded by the nearest entry of the codebook of its
position. Lloyd's rounds train the codebooks:

1. Every part lives with the owner of its entry, in the partition of (position, entry, salt). An
   entry with many members has many salts, so no owner holds more than a share of it.
2. Owners add up their resident members. Only sums and counts leave them, from which the new
   entries follow.
3. Owners compare their members with the new entries. Members that keep their entry stay where
   they are, and only the others move in the next shuffle.

Members move in blocks of many parts, without the ids of their vectors. In the end, one more
pass over the vectors codes them with the finished codebooks.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake.llm.batches import saved
from edulake.llm.vectors import is_usable, whole_numbers
from edulake.sources.raw import read_raw

SCALE = 256
POSITIONS = 16
ENTRIES = 64
ROUNDS = 2
#: Vectors for each salt, so that an owner holds at most the members of about this many.
OWNER_ROWS = 1_000_000
#: Numbers in a block of members, so that any batch of blocks stays small.
BLOCK_NUMBERS = 1024

MEMBERS = "position int, entry int, salt int, moved boolean, members array<long>"
OWNER = ("position", "entry", "salt")


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest row of ``book`` for each part, the first of equals, and its squared distance."""
    squares = lambda rows: np.einsum("ij,ij->i", rows, rows)
    apart = squares(parts)[:, None] - 2 * parts @ book.T + squares(book)
    entry = apart.argmin(axis=1)
    return entry, apart[np.arange(len(parts)), entry]


def _blocks(position: int, entry: np.ndarray, parts: np.ndarray, salt: int, moved: bool) -> pa.RecordBatch:
    """One row for each run of members with the same entry."""
    order, width = np.argsort(entry, kind="stable"), max(1, parts.shape[1])
    entry = entry[order]
    place = np.arange(len(entry)) - np.searchsorted(entry, entry)
    starts = np.flatnonzero(place % max(1, BLOCK_NUMBERS // width) == 0)
    members = pa.ListArray.from_arrays(pa.array([*starts * parts.shape[1], parts.size], pa.int32()), pa.array(parts[order].astype(np.int64).ravel()))
    same = lambda value, kind: pa.array([value] * len(starts), kind)
    columns = [same(position, pa.int32()), pa.array(entry[starts], pa.int32()), same(salt, pa.int32()), same(moved, pa.bool_()), members]
    return pa.record_batch(columns, names=["position", "entry", "salt", "moved", "members"])


def _salt(batch: int, salts: int) -> int:
    return (TaskContext.get().partitionId() + batch) % salts


def _first_members(vectors: DataFrame, books: np.ndarray, scale: int, salts: int) -> DataFrame:
    positions, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(batches):
            parts = whole_numbers(batch["vector"], scale, positions * width).reshape(-1, positions, width)
            for position, book in enumerate(books):
                yield _blocks(position, nearest_entries(parts[:, position], book)[0], parts[:, position], _salt(n, salts), True)

    return vectors.select("vector").mapInArrow(run, MEMBERS)


def _read_members(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per position of the batch: the entry of each member, and the members."""
    at = np.asarray(batch["position"])
    for position in np.unique(at).tolist():
        rows = batch.filter(pa.array(at == position))
        sizes = pc.list_value_length(rows["members"]).to_numpy() // width
        yield position, np.repeat(np.asarray(rows["entry"]), sizes), rows["members"].flatten().to_numpy().reshape(-1, width)


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of its members, rounded down; unused entries stay.

    Owners send one row for each of their entries and its components, whatever their members.
    """
    width = books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(width + 1, dtype=np.int64))
        for batch in batches:
            for position, entry, parts in _read_members(batch, width):
                order = np.argsort(entry, kind="stable")
                starts = np.flatnonzero(np.diff(entry[order], prepend=-1))
                counted = np.column_stack([parts, np.ones(len(parts), dtype=np.int64)])[order]
                for e, total in zip(entry[order][starts].tolist(), np.add.reduceat(counted, starts)):
                    sums[position, e] += total
        rows = [(p, e, axis, total, int(found[-1])) for (p, e), found in sums.items() for axis, total in enumerate(found[:-1].tolist())]
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], names=["position", "entry", "axis", "total", "size"])

    found = members.mapInArrow(run, "position int, entry int, axis int, total long, size long")
    books = books.copy()
    for r in found.groupBy("position", "entry", "axis").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
        books[r.position, r.entry, r.axis] = r.total // r["size"]
    return books


def _migrated(members: DataFrame, books: np.ndarray, salts: int) -> DataFrame:
    """The members with their nearest entries of ``books``; only those that change their entry are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(batches):
            for position, before, parts in _read_members(batch, books.shape[2]):
                entry, _ = nearest_entries(parts, books[position])
                for moved in (False, True):
                    chosen = (entry != before) == moved
                    yield _blocks(position, entry[chosen], parts[chosen], _salt(n, salts), moved)

    judged = saved(members.mapInArrow(run, MEMBERS))
    return judged.where(~F.col("moved")).union(judged.where("moved").repartition(*OWNER))


def train_codebooks(
    vectors: DataFrame, positions: int = POSITIONS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE, owner_rows: int = OWNER_ROWS
) -> np.ndarray:
    """Codebooks of whole numbers: (position, entry, place within the part).

    They start as the parts of the vectors with the ``entries`` smallest ids. ``vectors`` has
    ``vec_id`` and ``vector``, as given by :func:`usable_vectors`.
    """
    facts = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = -(-(facts.width or 0) // positions)
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    books = whole_numbers(first, scale, positions * width).reshape(len(first), positions, width).transpose(1, 0, 2)
    if not facts.n or not width:
        return books
    salts = -(-facts.n // owner_rows)
    for done in range(rounds):
        members = _migrated(members, books, salts) if done else saved(_first_members(vectors, books, scale, salts).repartition(*OWNER))
        books = _updated(members, books)
    return books


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` that can be coded: ``vec_id``, ``label`` and ``vector``.

    Vectors that are null or hold null or non-finite components are left out.
    """
    return vectors.select("vec_id", "label", F.col("embedding").alias("vector")).where(is_usable("vector"))


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each position) and ``error`` of every row.

    The error is the squared distance of a vector from what its code stands for.
    """
    positions, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = whole_numbers(batch["vector"], scale, positions * width).reshape(batch.num_rows, positions, width)
            found = [nearest_entries(parts[:, p], book) for p, book in enumerate(books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            error = sum(distance for _, distance in found).astype(np.int64)
            digits = 2 * positions
            columns = [batch["vec_id"], batch["label"], pa.array([codes[i : i + digits] for i in range(0, len(codes), digits)], pa.string()), pa.array(error)]
            yield pa.record_batch(columns, names=["vec_id", "label", "code", "error"])

    schema = T.StructType([vectors.schema["vec_id"], vectors.schema["label"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return vectors.select("vec_id", "label", "vector").mapInArrow(run, schema)


def compress_vectors(
    vectors: DataFrame, positions: int = POSITIONS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE, owner_rows: int = OWNER_ROWS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable rows of ``vectors`` (``vec_id``, ``embedding``, ``label``), and their codebooks.

    Repeated rows stay and count each time. A shorter vector, or one that cannot be cut equally,
    counts as if zeros followed. Other columns are ignored. At most 256 ``entries`` fit a code. Results
    are exact while scaled components stay below 2**24. Empty tables give no rows.
    """
    rows = usable_vectors(vectors)
    books = train_codebooks(rows, positions, entries, rounds, scale, owner_rows)
    return encode_vectors(rows, books, scale), books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a digest of the codebooks."""
    codes, books = compress_vectors(read_raw(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.astype(np.int64).ravel().tolist())).encode()).hexdigest()
    codes = saved(codes)
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    found = codes.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
