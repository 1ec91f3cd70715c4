"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brecha.llm.common import written


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (a long, b long): node, component.

    Alternating stars: each node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. Both are aggregates and joins, the edge count never grows, and the
    rounds grow with the logarithm of the longest path. Each round is written to shared storage.
    """
    now = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "components")
    seen = None
    for _ in range(max_rounds):
        both = now.select("a", "b").union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(smallest.select("a", F.col("least").alias("b"))).where("a != b").distinct())
        now = written(small, "components")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
