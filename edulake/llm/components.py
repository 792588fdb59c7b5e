"""Connected components of a large graph, as a loop of joins.

Every round replaces the links by shorter ones that keep the same components: first
each node's larger neighbours, then its smaller ones, are linked to the smallest node
that it sees. The links end as one star per component. The number of rounds grows
with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edulake.llm.batches import saved


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """``links`` lead from the larger node ``a`` to the smaller node ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node but the smallest.

    ``links`` has two columns of longs without nulls. Links of a node to itself and
    repeated links change nothing. No links give no rows.
    """
    links = links.toDF("a", "b").where("a <> b")
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "component")
        before = state
        links = saved(_smaller_to_smallest(_larger_to_smallest(links)))
