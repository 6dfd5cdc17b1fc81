"""Connected components of a large graph, by repeatedly turning it into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


def _starred(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours to the smallest node around: the larger ones, or else the smaller ones and the node itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    joined = both.join(least, "a")
    if larger_only:
        out = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select("b", "least").union(least.select("a", "least")).toDF("a", "b")
    return out.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node but the smallest ones.

    ``edges`` holds pairs ``a`` and ``b`` of whole numbers in any order; nodes
    without edges are left out, like the smallest node of each component.
    """
    state = None
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "edges")
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = stored(_starred(_starred(edges, True), False), "edges")
