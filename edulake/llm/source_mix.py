"""Mixing overlapping sources to target weights.

A document can belong to several sources. Documents with the same sources form a pattern,
and only the words of each pattern reach the driver. There a min-cost flow routes them:

* from each pattern, a first copy of its words at no cost and further copies at growing
  cost, so nothing is repeated while unused words can fill a quota;
* to the sources of the pattern, as much as each source's target.

The flow says how many words of a pattern are taken. Every document of the pattern gets
the whole copies in that, and documents in seeded order get one more until the rest is
used up. Reruns choose the same documents.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edulake.llm.batches import read_documents, saved

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
SEED = 42

#: Seeded order has so many places; documents of one place are taken together.
PLACES = 1 << 16


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], total: int, weights: Sequence[float] = WEIGHTS) -> dict[str | None, float]:
    """Words wanted of each source.

    Sources in order of their names, null last, take the weights in turn and share
    ``TOTAL_SHARE`` of ``total``. A source stops at ``MAX_COPIES`` times its own words; what
    it leaves is shared again by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    caps = {s: float(MAX_COPIES * sizes[s]) for s in names}
    full: set = set()
    while True:
        rest = TOTAL_SHARE * total - sum(caps[s] for s in full)
        unit = max(rest, 0.0) / (sum(w for s, w in weight.items() if s not in full) or 1)
        over = {s for s in names if s not in full and weight[s] * unit > caps[s]}
        if not over:
            return {s: caps[s] if s in full else weight[s] * unit for s in names}
        full |= over


def _related(patterns: dict[tuple, int]) -> list[list[tuple]]:
    """Patterns in groups that share no source with each other."""
    by_source = defaultdict(list)
    for pattern in patterns:
        for source in pattern:
            by_source[source].append(pattern)
    groups, seen = [], set()
    for start in patterns:
        if start in seen:
            continue
        seen.add(start)
        group, waiting = [], deque([start])
        while waiting:
            pattern = waiting.popleft()
            group.append(pattern)
            for related in (p for s in pattern for p in by_source.pop(s, ())):
                if related not in seen:
                    seen.add(related)
                    waiting.append(related)
        groups.append(group)
    return groups


def route(patterns: dict[tuple, int], quotas: dict[str | None, int], copies: int = MAX_COPIES) -> dict[tuple, int]:
    """Words to take of each pattern: a min-cost flow by shortest augmenting paths.

    The ``k``-th copy of a word costs ``k - 1``, so the total cost is convex.
    """
    taken = {}
    for group in _related(patterns):
        room: dict[tuple, dict] = defaultdict(dict)  # node -> {edge: [to, capacity, cost, reverse edge]}

        def link(a: tuple, b: tuple, capacity: int, cost: int, label: int = 0) -> None:
            room[a][(b, label)] = [b, capacity, cost, (a, -1 - label)]
            room[b][(a, -1 - label)] = [a, 0, -cost, (b, label)]

        for pattern in group:
            for k in range(copies):
                link(("from",), ("pattern", pattern), patterns[pattern], k, k)
            for source in pattern:
                link(("pattern", pattern), ("source", source), copies * patterns[pattern], 0)
        for source in {s for pattern in group for s in pattern}:
            link(("source", source), ("to",), quotas[source], 0)
        while True:
            cost, came, waiting = {("from",): 0}, {}, deque([("from",)])
            while waiting:
                node = waiting.popleft()
                for edge, (to, capacity, price, _) in room[node].items():
                    if capacity > 0 and cost[node] + price < cost.get(to, float("inf")):
                        cost[to], came[to] = cost[node] + price, (node, edge)
                        waiting.append(to)
            if ("to",) not in came:
                break
            path, node = [], ("to",)
            while node != ("from",):
                path.append(came[node])
                node = came[node][0]
            flow = min(room[a][edge][1] for a, edge in path)
            for a, edge in path:
                to, _, _, back = room[a][edge]
                room[a][edge][1] -= flow
                room[to][back][1] += flow
        for pattern in group:
            taken[pattern] = sum(room[("pattern", pattern)][(("from",), -1 - k)][1] for k in range(copies))
    return taken


def _pattern(sources: Column) -> Column:
    return F.array_sort(F.array_distinct(sources))


def _place(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(PLACES))


def mix(docs: DataFrame, sources: Column, weights: Sequence[float] = WEIGHTS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The mix's decision for each row of ``docs``, and the quotas.

    ``sources`` is an array column with the names of a row's sources; a null in it is a source
    of its own. Columns: ``row`` (the row of ``docs``), ``size`` (words) and ``copies`` (how often the mix takes the
    document, none to ``MAX_COPIES`` times). The quotas have ``source``, ``source_size`` and
    ``target``. An empty array belongs to no source and is not taken.
    """
    spark = docs.sparkSession
    key = F.to_json(_pattern(sources))
    sized = saved(docs.select(_pattern(sources).alias("sources"), key.alias("key"), _place(seed).alias("place"), word_count(F.col("text")).alias("size")))
    rows = sized.groupBy("key").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    patterns = {tuple(r.sources): r.size for r in rows}
    sizes: dict = defaultdict(int)
    for pattern, size in patterns.items():
        for source in pattern:
            sizes[source] += size
    targets = source_targets(sizes, sum(patterns.values()), weights)
    taken = route(patterns, {s: round(t) for s, t in targets.items()})
    # Words of a last, partial copy by pattern; a place is taken if that brings the sum nearer.
    whole = {r.key: divmod(taken[tuple(r.sources)], r.size) if r.size else (1, 0) for r in rows if r.sources}
    wanted = spark.createDataFrame(_table(key=list(whole), copies=[c for c, _ in whole.values()], rest=[r for _, r in whole.values()]))
    by_place = sized.groupBy("key", "place").agg(F.sum("size").alias("size")).join(wanted.where("rest > 0"), "key")
    middle = F.sum("size").over(Window.partitionBy("key").orderBy("place")) - F.col("size") / 2
    ends = {r.key: r.end for r in by_place.withColumn("middle", middle).where("middle <= rest").groupBy("key").agg(F.max("place").alias("end")).collect()}
    plan = spark.createDataFrame(_table(key=list(whole), whole=[c for c, _ in whole.values()], end=[ends.get(k, -1) for k in whole]))
    marked = docs.select(F.struct("*").alias("row"), key.alias("key"), _place(seed).alias("place"), word_count(F.col("text")).alias("size")).join(plan, "key", "left")
    copies = F.coalesce(F.col("whole") + (F.col("place") <= F.col("end")).cast("long"), F.lit(0))
    quotas = pa.table({"source": pa.array(list(targets), pa.string()), "source_size": pa.array([sizes[s] for s in targets], pa.int64()), "target": pa.array(list(targets.values()), pa.float64())})
    return marked.select("row", "size", copies.alias("copies")), spark.createDataFrame(quotas)


def _table(**columns: list) -> pa.Table:
    """A small table that Spark plans with its true size: names as text, numbers as longs."""
    return pa.table({name: pa.array(values, pa.string() if "key" in name else pa.int64()) for name, values in columns.items()})


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it is taken.

    A null source is a source of its own. Null and empty texts have no words and are taken like others.
    Repeated rows are taken equally often, an empty table gives no rows, and other columns keep their values whatever their names.
    """
    marked, _ = mix(docs, F.array(F.col("source")))
    return marked.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, source target and words taken of every document."""
    marked, quotas = mix(read_documents(spark, data_dir).select("doc_id", "text", "source"), F.array(F.col("source")))
    found = marked.join(quotas, F.col("row.source").eqNullSafe(F.col("source")))
    return found.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
