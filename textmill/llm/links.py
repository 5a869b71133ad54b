"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """``a, b, least``: each link with the smallest neighbour of ``a`` (or ``a`` itself)."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("k"), F.least("a", "least").alias("least"))
    return links.join(least, F.col("a") == F.col("k")).drop("k")


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two whole-number columns ``a, b``).

    ``root`` is the smallest node reachable. Links are rewired in turn to the
    smallest of all and of the smaller neighbours, until all point to their
    root; the number of turns grows with the logarithm of the longest chain.
    Each turn is written to shared storage. Links to oneself are ignored.
    """
    now = cut_lineage(links.where("a <> b").select("a", "b").distinct())
    mark = None
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        tied = _to_smallest(down)
        now = cut_lineage(tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            tied.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
