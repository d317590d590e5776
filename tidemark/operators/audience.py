"""Distinct users from stored daily summaries.

One mergeable HyperLogLog sketch per day and channel answers any range of days
and any set of channels, without the raw hits. A sketch has at most 16 KB
however many users it counts; its standard error is below 1%.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The sketch has 2 to this power registers.
SKETCH_BITS = 14


def daily_user_sketches(hits: DataFrame, channels: DataFrame) -> DataFrame:
    """``day, channel, users``: a sketch of the users active in the channel that day.

    Hits are reduced to one row per session and day before they meet the
    channel rows, so a session with very many hits costs no more than others.
    """
    active = hits.where("ts is not null").select("sessionId", F.to_date("ts").alias("day")).distinct()
    return (active.join(channels.where("userId is not null"), "sessionId")
            .groupBy("day", "channel").agg(F.hll_sketch_agg("userId", F.lit(SKETCH_BITS)).alias("users")))


def users_between(sketches: DataFrame, first, last, channels: Sequence[str | None] | None = None) -> DataFrame:
    """``approx_users``: one row with the distinct users of the days from
    ``first`` to ``last`` in ``channels`` (all if None), each counted once."""
    chosen = sketches.where(F.col("day").between(F.lit(first), F.lit(last)))
    if channels is not None:
        named = F.col("channel").isin([c for c in channels if c is not None])
        chosen = chosen.where(F.coalesce(named, F.lit(None in channels)))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("approx_users"))


def rolling_users(sketches: DataFrame, short: int = 7, long: int = 28) -> DataFrame:
    """Distinct users of the last ``short`` and ``long`` days, per day and channel.

    Each sketch goes to the days whose window holds it, up to the last active
    day. That is ``long`` rows per day and channel, whatever the number of users.
    """
    last = sketches.agg(F.max("day").alias("last"))
    served = sketches.crossJoin(last).select(
        "channel", "users", F.col("day").alias("active"),
        F.explode(F.sequence("day", F.least(F.date_add("day", long - 1), "last"))).alias("day"))

    def users(days: int) -> F.Column:
        recent = F.when(F.date_diff("day", "active") < days, F.col("users"))
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(recent)), F.lit(0)).alias(f"approx_users_{days}d")

    return served.groupBy("day", "channel").agg(users(short), users(long))
