"""Generic keyed operators: first row per key, head/tail per series,
key audits, change classification and set-based merges.

All of them are aggregates or windows partitioned by a key, so they spread
over the cluster by that key. Where a key may be hot (one key holding a large
share of rows) they are written as aggregates, which combine map-side before
the shuffle, rather than as windows, which would send the whole key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first row of each key by ``order_by`` (ascending, nulls first).

    Written as ``min(struct(order..., rest...))`` so partial aggregation runs
    before the shuffle and a hot key costs one row per map task. Remaining
    columns break ties, which makes the result deterministic.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order_by)]
    cols += [F.col(f"_best.{c}").alias(c) for c in rest]
    return best.select(*cols).select(*df.columns)


def head_per_series(df: DataFrame, series: Sequence[str], order_by: Sequence[Column],
                    n: int = 90) -> DataFrame:
    """Keep the first ``n`` rows of each series in ``order_by`` order.

    A row_number filter, which Catalyst turns into a per-partition group limit
    before the shuffle.
    """
    w = Window.partitionBy(*series).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn"))


def tail_per_series(df: DataFrame, series: Sequence[str], order_by: Sequence[Column],
                    n: int = 90) -> DataFrame:
    """Keep the last ``n`` rows of each series in ``order_by`` order."""
    w = Window.partitionBy(*series).orderBy(*[c.desc() for c in order_by])
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).drop("_rn"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys stored more than once, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def classify_changes(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows plus ``action``: 'update' when the target holds the key, else
    'insert'. A null key never matches. The target contributes only its
    distinct keys, so repeated target rows do not multiply source rows."""
    keys = list(keys)
    present = target.select(*keys).distinct().withColumn("_present", F.lit(True))
    return (source.join(present, keys, "left")
            .withColumn("action", F.when(F.col("_present"), F.lit("update"))
                        .otherwise(F.lit("insert")))
            .drop("_present"))


def load_report(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows loaded, inserted and updated, overall or per ``by``."""
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("action") == "insert").alias("n_inserted"),
            F.count_if(F.col("action") == "update").alias("n_updated")]
    return changes.groupBy(*by).agg(*aggs)


def latest_per_key(df: DataFrame, keys: Sequence[str], recency: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``recency`` tuple."""
    keys = list(keys)
    recency = list(recency)
    rest = [c for c in df.columns if c not in keys and c not in recency]
    packed = F.struct(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(recency)],
                      *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_best._r{i}").alias(c) for i, c in enumerate(recency)]
    cols += [F.col(f"_best.{c}").alias(c) for c in rest]
    return best.select(*cols).select(*df.columns)


def upsert_rows(target: DataFrame, winners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Next contents of a keyed upsert: target rows whose key has no winner,
    unchanged with repeats kept, plus the winners. Union is by name."""
    keys = list(keys)
    kept = target.join(winners.select(*keys), keys, "left_anti")
    return kept.unionByName(winners.select(*target.columns))


def merge_newer(current: DataFrame, incoming: DataFrame, keys: Sequence[str],
                recency: Sequence[str]) -> DataFrame:
    """Next contents when ``incoming`` rows (one per key) replace the
    ``current`` rows of their key unless those are newer.

    Both sides carry the ``recency`` columns (compared as a tuple); current
    rows with a null first recency value predate any tracked load and are
    always replaced. Applying the same rows twice, or an older row after a
    newer one, leaves the result unchanged.
    """
    keys, recency = list(keys), list(recency)
    newest = (current.groupBy(*keys)
              .agg(F.max(F.struct(*[F.col(c) for c in recency])).alias("_cur")))
    mine = F.struct(*[F.col(c) for c in recency])
    cur_first = F.col(f"_cur.{recency[0]}")
    applied = (incoming.join(newest, keys, "left")
               .where(F.col("_cur").isNull() | cur_first.isNull() | (mine >= F.col("_cur")))
               .drop("_cur"))
    kept = current.join(applied.select(*keys), keys, "left_anti")
    return kept.unionByName(applied.select(*current.columns))
