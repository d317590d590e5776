"""Forecasts of a tree of members, groups and their total that add up.

Each node has its own forecast, and these rarely agree. The reconciled ones
stay as close to them as possible: squared changes, divided by the node's
latest value, have the least sum. For a tree of two levels that has a closed
form, so two small aggregates over the members give the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _drift(values: DataFrame, node: list[str], periods: int) -> DataFrame:
    """``step, base, latest`` per node: drift forecasts from its first and last value."""
    fitted = values.groupBy(*node).agg(F.min_by("value", "date").alias("first"), F.max_by("value", "date").alias("latest"),
                                       F.count("*").alias("n"))
    steps = fitted.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    return steps.select(*node, "step", "latest", (F.col("latest") + F.col("step") * (F.col("latest") - F.col("first"))
                                                  / (F.col("n") - 1)).alias("base"))


def reconciled_forecasts(values: DataFrame, periods: int = 7) -> DataFrame:
    """``level, name, step, base_forecast, forecast`` for members, groups and the total.

    ``values`` has ``member, grp, date, value``, one row per member and date,
    with finite values above 0. Members without a value on the latest date, or
    with no earlier one, take no part. A null group is a group.
    """
    last = values.agg(F.max("date").alias("last"))
    current = values.groupBy("member").agg(F.max("date").alias("last"), F.count("*").alias("n")).where("n > 1")
    own = values.join(current.join(last, "last").select("member"), "member", "left_semi")
    members = _drift(own, ["grp", "member"], periods)
    groups = _drift(own.groupBy("grp", "date").agg(F.sum("value").alias("value")), ["grp"], periods)
    market = _drift(own.groupBy("date").agg(F.sum("value").alias("value")), [], periods).select(
        "step", F.col("base").alias("market_base"), F.col("latest").alias("market_latest"))
    # Let t be the total's change per latest value and u that of a group. A member then changes by
    # -(u + t) per latest value, and a group's latest value is the sum of its members'.
    summed = members.groupBy("grp", "step").agg(F.sum("base").alias("parts"))
    nodes = groups.join(summed.withColumnRenamed("grp", "own").withColumnRenamed("step", "own_step"),
                        F.expr("grp <=> own and step = own_step")).select("grp", "step", "base", "latest", "parts")
    total = (nodes.groupBy("step").agg(F.sum((F.col("base") + F.col("parts")) / 2).alias("halfway"))
             .join(market, "step").select("step", "market_base", "market_latest",
                                          ((F.col("halfway") - F.col("market_base")) / (1.5 * F.col("market_latest"))).alias("t")))
    moved = nodes.join(total.select("step", "t"), "step").withColumn(
        "u", (F.col("parts") - F.col("base")) / (2 * F.col("latest")) - F.col("t") / 2)
    shifts = moved.select(F.col("grp").alias("own"), F.col("step").alias("own_step"), "u", "t")
    by_member = members.join(shifts, F.expr("grp <=> own and step = own_step"))

    def rows(df: DataFrame, level: str, name: str, base: str, forecast: str) -> DataFrame:
        return df.select(F.lit(level).alias("level"), F.expr(name).alias("name"), "step", F.col(base).alias("base_forecast"),
                         F.expr(forecast).alias("forecast"))

    return (rows(by_member, "symbol", "member", "base", "base - latest * (u + t)")
            .unionByName(rows(moved, "sector", "grp", "base", "base + latest * u"))
            .unionByName(rows(total, "market", "cast(null as string)", "market_base", "market_base + market_latest * t")))
