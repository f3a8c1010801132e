"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links each neighbour of a node to the smallest node next to it.

    Smallest nodes come from a pre-aggregated table and a join that can split a hot
    node's rows, so that a node with very many links doesn't land in one task.
    """
    small = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    joined = edges.join(small, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    onward = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return onward.unionByName(small.select("a", F.col("m").alias("b"))).where("a <> b")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: nodes hand their smallest neighbour to
    larger neighbours, then to smaller ones.  Rounds grow with the logarithm of the
    longest chain.  Each round is checkpointed, so a lost executor costs one round.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _to_smallest(both, larger_only=True).where("a <> b").distinct()
        edges = _to_smallest(stars, larger_only=False).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    own = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(own)
