"""Connected components of a graph given as edges between 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a`` and ``b``).

    Nodes of one component share a root, which is one of them. Each round
    every node picks the least node among itself and its neighbours, and the
    graph contracts to the picked nodes. Rounds alternate between the order
    of the ids, which collapses stars at once, and a fresh pseudo-random
    order, which halves long chains whatever their ids. Nothing is collected:
    the edges shrink to none on the cluster. An empty input gives no rows.
    """
    picks: list[DataFrame] = []
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    while not edges.isEmpty():
        turn = len(picks)

        def order(node, turn=turn):
            return F.struct((F.xxhash64(F.lit(turn), node) if turn % 2 else node).alias("order"), node.alias("id"))

        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pick = stored(
            ends.groupBy(F.col("a").alias("node")).agg(F.min(order(F.col("b"))).alias("least"))
            .select("node", F.least(order(F.col("node")), "least")["id"].alias("root")), "picks")
        picks.append(pick)
        left, right = (pick.select(F.col("node").alias(end), F.col("root").alias(f"to_{end}")) for end in "ab")
        edges = stored(
            edges.join(left, "a").join(right, "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
    if not picks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = picks.pop()
    while picks:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("later"))
        roots = stored(picks.pop().join(later, "root", "left")
                       .select("node", F.coalesce("later", "root").alias("root")), "roots")
    return roots
