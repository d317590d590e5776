"""One-day column batches from a market-data library.

A batch row carries one array per value (open, high, low, close, adj_close,
volume) for one symbol and run; the bar is element 0 of each array. The run
date is the first ten characters of the run's logical timestamp. Batches
carry no date of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import date_text, logical_date, next_day_text

VALUES = ["open", "high", "low", "close", "volume"]


def run_windows(batches: DataFrame) -> DataFrame:
    """Run date and the one-day request range [start_text, end_text) per batch."""
    run_date = logical_date("logical_ts")
    return batches.select("batch_id", run_date.alias("run_date"),
                          date_text(run_date).alias("start_text"),
                          next_day_text(run_date).alias("end_text"))


def _first(name: str) -> Column:
    return F.get(F.col(name), 0)


def usable(batches: DataFrame) -> Column:
    """True when every value array has a non-null element 0."""
    ok = F.lit(True)
    for v in VALUES:
        ok = ok & _first(v).isNotNull()
    return ok


def unpack(batches: DataFrame) -> DataFrame:
    """One typed bar per usable batch: element 0 of each value, stamped with
    the run date. Later elements and adj_close are ignored."""
    return (batches.where(usable(batches))
            .select("batch_id", "symbol", logical_date("logical_ts").alias("run_date"),
                    *[_first(v).alias(v) for v in VALUES], "fetched_at"))


def empty_batches(batches: DataFrame) -> DataFrame:
    """Batches with no usable bar: 'empty' when a value array is null or has
    no elements, else 'null_value' when an element 0 is null."""
    empty = F.lit(False)
    for v in VALUES:
        empty = empty | F.col(v).isNull() | (F.size(v) == 0)
    reason = (F.when(empty, F.lit("empty"))
              .when(~usable(batches), F.lit("null_value")))
    run_date = logical_date("logical_ts")
    return (batches.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("batch_id", "symbol", run_date.alias("run_date"),
                    (F.weekday(run_date) >= 5).alias("is_weekend"), "reason"))
