"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.columns import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node reachable, for all nodes in ``links`` (longs ``a``, ``b``).

    Alternates two steps until nothing changes: every node points its larger
    neighbours to its least one, then its smaller neighbours too. A component
    becomes a star in a number of rounds that grows with the logarithm of its
    size, and no step gathers a node's neighbours in one place: each is a
    minimum per node and a join. The rounds are written out, so a lost executor
    repeats one of them at most.
    """
    def least_first(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def pointed(pairs: DataFrame, both: bool) -> DataFrame:
        """Link each node's neighbours (the larger ones, or those it points to) to its least neighbour."""
        near = pairs.union(pairs.select("b", "a")) if both else pairs
        least = near.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("low", "a").alias("low"))
        moved = near.join(least, near["a"] == least["node"])
        new = moved.where("b > a") if both else moved
        return least_first(new.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("low").alias("b"))))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(
            F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")),
            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = staged(least_first(links.select("a", "b")), "links")
    before = state(pairs)
    while True:
        pairs = staged(pointed(pointed(pairs, True), False), "links")
        now = state(pairs)
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
