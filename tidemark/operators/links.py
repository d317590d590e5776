"""Groups of ids that are linked through something they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_workspace


def _stored(edges: DataFrame) -> DataFrame:
    """The distinct edges, written to the shared folder: a lost executor then repeats one step, not all."""
    path = new_workspace(edges.sparkSession, "links")
    edges.distinct().write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _to_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Tie the neighbours of every id to the least of them (``id > to`` in each edge).

    With ``upward`` an id's greater neighbours move, otherwise the id itself
    and its smaller ones. Either step keeps all groups connected.
    """
    if upward:
        ends = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = ends.groupBy("id").agg(F.least("id", F.min("to")).alias("least"))
        return ends.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to"))
    least = edges.groupBy("id").agg(F.min("to").alias("least"))
    moved = edges.join(least, "id").where("to > least").select(F.col("to").alias("id"), F.col("least").alias("to"))
    return moved.unionByName(least.select("id", F.col("least").alias("to")))


def linked_groups(pairs: DataFrame, member: str, shared: str) -> DataFrame:
    """``member, group_id`` for every member that shares a value with another one.

    Members are grouped if a chain of shared values connects them; the group's
    id is its least member. A shared value ties its members to the least of
    them, so a value with many members gives as many edges, not all pairs.
    The edges are then redrawn until every group is a star around its least
    member. Nulls link nothing.
    """
    pairs = pairs.select(F.col(member).alias("id"), F.col(shared).alias("value")).dropna()
    least = pairs.groupBy("value").agg(F.min("id").alias("to"), F.max("id").alias("most")).where("to < most")
    edges = _stored(pairs.join(least, "value").where("id > to").select("id", "to"))
    state = None
    while True:
        # Equal digests mean that a whole turn moved nothing: all groups are stars.
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        edges = _stored(_to_least(_stored(_to_least(edges, upward=True)), upward=False))
    members = edges.unionByName(edges.select(F.col("to").alias("id"), "to").distinct())
    return members.select(F.col("id").alias(member), F.col("to").alias("group_id"))
