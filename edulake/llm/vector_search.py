"""Exact search for the highest inner products, as a join over Voronoi cells.

1. A few vectors become pivots. Every vector belongs to the cell of its nearest pivot.
2. Cells of queries are put together to parts of bounded size; a large cell is split. A summary
   of each part says between which values the products of its queries with each pivot lie.
3. With the distance ``d`` of a vector from its pivot ``p``, its product with a query ``q`` is at
   most ``q.p + |q| d`` and at least ``q.p - |q| d``. The vectors nearest to the pivots so give
   each part a score that all its queries surely reach ``k`` times. Only vectors that can reach
   it are sent to the part.
4. Each part is solved in blocks of bounded size, and the best of all blocks are kept.

The summaries grow with the number of parts and pivots only. Where vectors have no structure,
no bound helps, and every vector meets every query, still in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edulake.llm.batches import saved
from edulake.llm.vectors import best_columns, is_usable, products, whole_numbers
from edulake.sources.raw import read_raw

SCALE = 1024
PIVOTS = 64
QUERY_ROWS = 4096
DATA_ROWS = 16384
#: Rows of part summaries that every task may hold; beyond it, they are joined by shuffling.
SUMMARY_ROWS = 200_000

RESULT = "query_id long, vec_id long, score long"


def _usable_rows(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & is_usable("vector"))


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = lambda rows: np.einsum("ij,ij->i", rows, rows)
    return np.sqrt(np.maximum(squares(vectors)[:, None] - 2 * vectors @ pivots.T + squares(pivots), 0))


def _in_cells(rows: DataFrame, pivots: np.ndarray, scale: int) -> DataFrame:
    """``rows`` with the nearest pivot (``cell``) of each vector and its ``distance``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _distances(whole_numbers(batch["vector"], scale, pivots.shape[1]), pivots)
            cell = apart.argmin(axis=1)
            columns = [batch["vec_id"], batch["vector"], pa.array(cell, pa.int32()), pa.array(apart[np.arange(len(cell)), cell])]
            yield pa.record_batch(columns, names=["vec_id", "vector", "cell", "distance"])

    return rows.mapInArrow(run, f"vec_id long, vector {rows.schema['vector'].dataType.simpleString()}, cell int, distance double")


def _neighbours_in_turn(pivots: np.ndarray) -> list[int]:
    """All pivots, each followed by the nearest one not yet listed."""
    apart, order = _distances(pivots, pivots), [0]
    apart[:, 0] = np.inf
    while len(order) < len(pivots):
        order.append(int(apart[order[-1]].argmin()))
        apart[:, order[-1]] = np.inf
    return order


def deal_cells(order: list[int], sizes: Mapping[int, int], rows: int) -> tuple[list[int], list[int]]:
    """For each cell, its first part and over how many parts it is spread.

    Neighbouring cells share a part while they hold at most ``rows`` queries together.
    """
    first, spread = [0] * len(order), [1] * len(order)
    part = held = 0
    for cell in order:
        size = sizes.get(cell, 0)
        if held and held + size > rows:
            part, held = part + 1, 0
        first[cell], spread[cell] = part, max(1, -(-size // rows))
        part, held = part + spread[cell] - 1, held + size if spread[cell] == 1 else rows
    return first, spread


def _views(queries: DataFrame, pivots: np.ndarray, scale: int) -> DataFrame:
    """Per ``part`` and ``cell``: least and greatest product of its queries with the pivot, and their greatest length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            part = np.asarray(batch["part"])
            order = np.argsort(part, kind="stable")
            starts = np.flatnonzero(np.diff(part[order], prepend=-1))
            vectors = whole_numbers(batch["vector"], scale, pivots.shape[1])[order]
            with_pivots, n = vectors @ pivots.T, len(pivots)
            columns = [
                pa.array(np.repeat(part[order][starts], n), pa.int32()),
                pa.array(np.tile(np.arange(n), len(starts)), pa.int32()),
                pa.array(np.minimum.reduceat(with_pivots, starts).ravel()),
                pa.array(np.maximum.reduceat(with_pivots, starts).ravel()),
                pa.array(np.repeat(np.maximum.reduceat(np.linalg.norm(vectors, axis=1), starts), n)),
            ]
            yield pa.record_batch(columns, names=["part", "cell", "least", "greatest", "length"])

    found = queries.select("part", "vector").mapInArrow(run, "part int, cell int, least double, greatest double, length double")
    return found.groupBy("part", "cell").agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.max("length").alias("length"))


def _can_reach(distance: str) -> Column:
    """Whether a vector this far from its pivot may be among the best of the part's queries."""
    slack = 1e-9 * (1 + F.abs("sure"))
    return F.col("sure").isNull() | (F.col("greatest") + F.col("length") * F.col(distance) >= F.col("sure") - slack)


def _part_bounds(views: DataFrame, placed: DataFrame, k: int, data_rows: int) -> DataFrame:
    """``views`` with the score that each part's queries ``sure``ly reach, and into how many ``blocks`` its vectors go."""
    nearest = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    # One more than asked for, as a query never finds itself; at most PIVOTS * (k + 1) rows.
    near = placed.select("cell", "vec_id", "distance").withColumn("nth", nearest).where(F.col("nth") <= k + 1).drop("nth")
    reached = views.join(F.broadcast(near), "cell").groupBy("part", "vec_id").agg(F.max(F.col("least") - F.col("length") * F.col("distance")).alias("sure"))
    best = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("sure")))
    sure = reached.withColumn("nth", best).where(F.col("nth") == k + 1).select("part", "sure")
    cells = placed.groupBy("cell").agg(F.count("*").alias("size"), F.max("distance").alias("reach"))
    bounded = views.join(sure, "part", "left").join(F.broadcast(cells), "cell").where(_can_reach("reach"))
    blocks = bounded.groupBy("part").agg(F.ceil(F.sum("size") / data_rows).cast("int").alias("blocks"))
    return bounded.join(blocks, "part").select("part", "cell", "greatest", "length", "sure", "blocks")


def _solver(k: int, scale: int, width: int):
    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        ids = data["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        query_ids, found = queries["vec_id"].to_numpy(), [np.zeros((3, 0), dtype=np.int64)]
        if len(ids) and len(query_ids):
            vectors = whole_numbers(data["vector"].combine_chunks(), scale, width)[order]
            asked = whole_numbers(queries["vector"].combine_chunks(), scale, width)
            for start in range(0, len(asked), 256):
                own = query_ids[start : start + 256, None]
                spare = int((np.searchsorted(ids, own, "right") - np.searchsorted(ids, own)).max())
                scores = products(asked[start : start + 256], vectors)
                best = best_columns(scores, k + spare)
                rows = np.stack(np.broadcast_arrays(own, ids[best], np.take_along_axis(scores, best, axis=1).astype(np.int64)))
                found.append(rows[:, rows[0] != rows[1]])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(found, axis=1))))

    return solve


def highest_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = SCALE, pivots: int = PIVOTS, query_rows: int = QUERY_ROWS, data_rows: int = DATA_ROWS
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Components become
    ``floor(scale * x)``, and scores are 64-bit integers. Columns: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores rank by ``vec_id``.

    Rows without an id, and vectors that are null or hold null or non-finite components, take no
    part. Rows with the query's own id are no results for it. Of several queries with one id, the least vector
    counts. Repeated rows of ``vectors`` are separate results. A shorter vector counts as if zeros
    followed. Empty tables give no rows. Memory follows ``query_rows`` and ``data_rows``.
    """
    spark = vectors.sparkSession
    data, asked = _usable_rows(vectors), _usable_rows(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    width = data.select("vector").union(asked.select("vector")).agg(F.max(F.size("vector"))).first()[0]
    chosen = data.orderBy(F.xxhash64("vec_id"), "vector").limit(pivots).select("vector").toArrow()["vector"].combine_chunks()
    if not len(chosen):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    at = whole_numbers(chosen, scale, width)

    placed, asked = saved(_in_cells(data, at, scale)), saved(_in_cells(asked, at, scale))
    sizes = {r.cell: r["count"] for r in asked.groupBy("cell").count().collect()}
    first, spread = deal_cells(_neighbours_in_turn(at), sizes, query_rows)
    of_cell = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cell"))
    asked = asked.select("vec_id", "vector", (of_cell(first) + F.pmod(F.xxhash64("vec_id"), of_cell(spread))).cast("int").alias("part"))

    bounds = saved(_part_bounds(_views(asked, at, scale), placed, k, data_rows))
    small = (max(first) + max(spread)) * len(at) <= SUMMARY_ROWS
    sent = placed.join(F.broadcast(bounds) if small else bounds, "cell").where(_can_reach("distance"))
    sent = sent.select("part", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), "vec_id", "vector")
    asked = asked.join(bounds.select("part", "blocks").distinct(), "part")
    asked = asked.select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "vec_id", "vector")
    found = asked.groupBy("part", "block").cogroup(sent.groupBy("part", "block")).applyInArrow(_solver(k, scale, width), RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = read_raw(spark, data_dir, "embeddings")
    return highest_products(vectors.where("vec_id % 100 = 0"), vectors)
