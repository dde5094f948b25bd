"""Connected components of an edge table in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.storage import stored


def _relabel(pairs: DataFrame, keep, include_self: bool) -> DataFrame:
    """Send neighbours of each node ``u`` to the smallest of ``u`` and its
    neighbours. ``pairs`` holds (u, v) rows; ``keep`` picks the neighbours
    that are moved. The minimum per node is stored first: the join then
    reads two stored tables, so adaptive execution can split a node that
    holds a large share of the edges."""
    lowest = stored(pairs.groupBy("u").agg(F.min("v").alias("low")).select(
        F.col("u").alias("n"), F.least("u", "low").alias("low")))
    moved = pairs.join(lowest, F.col("u") == F.col("n"))
    out = moved.where(keep).select(F.col("v").alias("a"), F.col("low").alias("b"))
    if include_self:
        out = out.unionByName(lowest.select(F.col("n").alias("a"), F.col("low").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its
    smallest node. Rows with a NULL end are ignored.

    Alternates two steps until nothing moves: every node links its larger
    neighbours to the smallest node it knows, then its smaller ones. Each
    pair of steps shortens long chains by a constant factor, so the number
    of rounds grows with the logarithm of the longest chain. Each round is
    stored; no neighbourhood is ever collected."""
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a") != F.col("b"))
    edges = stored(edges.distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    before = _checksum(edges)
    while before[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
        stars = stored(_relabel(both, F.col("v") > F.col("u"), include_self=False))
        down = stars.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        edges = stored(_relabel(down, F.col("v") < F.col("u"), include_self=True))
        after = _checksum(edges)
        if after == before:
            break
        before = after
    return nodes.join(edges, F.col("node") == F.col("a"), "left").select(
        "node", F.coalesce("b", "node").alias("component"))
