"""Connected components of a large graph from its edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mantlegrid.llm.staging import stage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the other) neighbours of every node to the smallest node around it.

    The smallest neighbour is aggregated before it is joined back, so a node
    with very many neighbours is never gathered in one task.
    """
    if larger:
        edges = edges.union(edges.select("b", "a"))
    else:
        edges = edges.select(F.greatest("a", "b"), F.least("a", "b"))
    edges = edges.toDF("node", "other")
    lowest = edges.groupBy(F.col("node").alias("of")).agg(F.least(F.min("other"), F.first("node")).alias("low"))
    joined = edges.join(lowest, F.col("node") == F.col("of"))
    if larger:
        tied = joined.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        tied = joined.select(F.explode(F.array("node", "other")).alias("a"), F.col("low").alias("b"))
    return tied.where("a != b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Nodes that name their own component are included. Each pass writes its
    edges to the shared folder; the number of passes grows with the
    logarithm of the longest chain, not with its length.
    """
    edges = edges.select("a", "b").where("a != b")
    before = None
    while True:
        edges = stage(_stars(_stars(edges, larger=True), larger=False), "stars")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
