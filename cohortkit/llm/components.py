"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import discard, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node id of every node that has an edge to another node.

    ``edges`` has the columns ``a`` and ``b``. Returns ``id`` and ``component_id``, one row
    per node; without edges, no rows. Edges may repeat, run either way or be loops.

    Alternates two steps until nothing changes: each node links its larger neighbours to
    its smallest neighbour, then its smaller neighbours and itself likewise. Every round is
    a partial minimum and a join, so a node with a third of all edges is aggregated before
    the shuffle, and no list of neighbours is ever built. Rounds grow with the logarithm of
    the longest path.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "graph_edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        before, edges = edges, stored(_small_star(_large_star(edges)), "graph_edges")
        discard(before)
    # every remaining edge leads from a node to its component's smallest node
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        edges.select("b", "b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", "low")).distinct()
