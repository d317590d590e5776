"""A reproducible shuffle of row numbers, and shards computed from it."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

ROUNDS = 4
_PLACE_BITS = 33


def numbered(rows: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """``rows`` with a global number from 0 in ``order``, without one sorting task.

    Rows are range-partitioned, numbered inside their partition and shifted by
    the sizes of the partitions before. Rows equal in ``order`` may fall into
    several partitions, so a key that many rows share does not meet in one.
    Pass narrow rows: they are written once.
    """
    tie = "_tie"
    placed = stored(
        rows.withColumn(tie, F.monotonically_increasing_id()).repartitionByRange(*order, tie)
        .sortWithinPartitions(*order, tie)
        .select(*rows.columns, F.monotonically_increasing_id().alias("_place")), "numbered")
    part = F.shiftright("_place", _PLACE_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    # One row per partition, whatever the number of rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = F.col("_place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (placed.withColumn("_part", part).join(starts, "_part")
            .select(*rows.columns, (F.col("_start") + inside).alias(name)))


def _grid(count: int) -> tuple[int, int]:
    """Two nearly equal factors whose product is at least ``count``, by as little as possible."""
    side = isqrt(max(count - 1, 0)) + 1
    return min(((a, -(-count // a)) for a in range(side, side + 1000)), key=lambda ab: ab[0] * ab[1])


def permuted(number: Column, count: int, seed: int) -> Column:
    """A keyed permutation of the numbers 0 to ``count`` - 1.

    A Feistel network permutes a grid slightly larger than ``count``. A
    result outside the range is permuted again (cycle walking). A walk visits
    each outside point at most once, which bounds its length exactly.
    """
    if count <= 1:
        return number
    left_size, right_size = _grid(count)
    outside = left_size * right_size - count

    def feistel(x: Column) -> Column:
        left, right = F.floor(x / right_size).cast("long"), F.pmod(x, F.lit(right_size))
        for turn in range(ROUNDS):
            if turn % 2 == 0:
                left = F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), right), F.lit(left_size)),
                              F.lit(left_size))
            else:
                right = F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), left), F.lit(right_size)),
                               F.lit(right_size))
        return (left * right_size + right).cast("long")

    once = feistel(number)
    if not outside:
        return once
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(outside)), once,
                       lambda x, _: F.when(x < count, x).otherwise(feistel(x)))
    return F.when(once < count, once).otherwise(walk)


def sharded(docs: DataFrame, shards: int = 8, seed: int = 17, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """Deal all documents into ``shards`` shards in a reproducible random order.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. The
    documents are numbered by id, size and checksum, the numbers permuted,
    and the permuted number gives the shard (its remainder) and the slot (its
    quotient). So shard sizes differ by one row at most, slots have no gaps,
    and both can be computed from a row's number alone. The law is ``rows``,
    under which a further shard moves most rows: ``grown_shard`` is null.

    ``size`` is the UTF-8 bytes plus one separator; a null text has no bytes.
    Repeated rows are dealt one by one. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = stored(docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                                F.crc32(text).alias("text_crc32")), "sizes")
    place = permuted(F.col("row_number"), narrow.count(), seed)
    return (numbered(narrow, ["doc_id", "size", "text_crc32"]).withColumn("place", place)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                    F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
