"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _state(edges: DataFrame) -> tuple:
    """Size and content sum of an edge set; equal when nothing changed."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).collect()[0])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the bigint edges ``a, b``.

    ``root`` is the smallest node of the component. Alternating steps rewire
    each node's larger and smaller neighbours to the smallest one it sees, until
    every component is a star around its root; the number of steps grows with
    the logarithm of the graph, not with the length of its chains. Neighbours are
    only ever aggregated to their minimum, so a node with very many of them is
    no larger a task, and each step is written to the checkpoint folder.
    Edges from a node to itself are ignored.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.filter("a <> b").select(larger, smaller).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        low = F.least("low", "node").alias("b")
        large = both.join(least, both["a"] == least["node"]).filter("b > a").select(F.col("b").alias("a"), low)
        large = stored(large.filter("a <> b").distinct())
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = large.join(least, large["a"] == least["node"]).select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.union(least.select("node", "low")).filter("a <> b")
        edges = stored(small.distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))
