"""Session analytics over the two raw session tables.

``hits`` is session_timestamp (sessionId, ts), one row per page hit;
``channels`` is user_session_channel (userId, sessionId, channel).

Hit tables carry hot sessions (an uptime probe can hold a tenth of all hits),
so every per-session step is an aggregate that combines map-side before the
shuffle; no window or join ever sees a session's raw hits in one task. Joins
to the channel table happen after hits are reduced to one row per session
(or per session and day), so the join keys are no longer skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import seconds_between, week_start_ts
from tidemark.operators.shape import drop_null_timestamps

SESSION = "sessionId"


def first_hits(hits: DataFrame) -> DataFrame:
    """sessionId, first_ts, n_hits for sessions with at least one non-null ts."""
    return (hits.where(F.col("ts").isNotNull())
            .groupBy(SESSION)
            .agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n_hits")))


def session_summary(channels: DataFrame, hits: DataFrame) -> DataFrame:
    """One row per channel row whose session has a non-null hit, with the
    session's first hit time and the Monday that starts its week.

    Channel rows are copied as they are: repeated rows stay and a null channel
    stays null.
    """
    first = (drop_null_timestamps(hits).groupBy(SESSION)
             .agg(F.min("ts").alias("session_timestamp")))
    return (channels.select("userId", SESSION, "channel")
            .join(first, SESSION, "inner")
            .select("userId", SESSION, "channel", "session_timestamp",
                    week_start_ts("session_timestamp").alias("session_week")))


def orphan_channel_rows(channels: DataFrame, hits: DataFrame) -> DataFrame:
    """Channel rows the summary drops: their session has no non-null hit.
    ``has_null_hits`` tells whether the session has hit rows at all."""
    per_session = hits.groupBy(SESSION).agg(F.count("ts").alias("_n_ts"))
    return (channels.select("userId", SESSION, "channel")
            .join(per_session, SESSION, "left")
            .where(F.col("_n_ts").isNull() | (F.col("_n_ts") == 0))
            .select("userId", SESSION, "channel",
                    F.col("_n_ts").isNotNull().alias("has_null_hits")))


def sessions_without_channel(channels: DataFrame, hits: DataFrame) -> DataFrame:
    """Sessions with hit rows but no channel row: n_hits (null ts included) and
    the first non-null ts."""
    per_session = hits.groupBy(SESSION).agg(F.count(F.lit(1)).alias("n_hits"),
                                            F.min("ts").alias("first_ts"))
    return (per_session.join(channels.select(SESSION), SESSION, "left_anti")
            .select(SESSION, "n_hits", "first_ts"))


def duplicate_channel_sessions(channels: DataFrame) -> DataFrame:
    """Audit of the declared key sessionId: sessions with more than one row."""
    distinct_rows = (channels.groupBy(SESSION, "userId", "channel")
                     .agg(F.count(F.lit(1)).alias("_n")))
    return (distinct_rows.groupBy(SESSION)
            .agg(F.sum("_n").alias("n_rows"),
                 F.count_distinct("userId").alias("n_users"),
                 F.count_distinct("channel").alias("n_channels"),
                 F.count(F.lit(1)).alias("_n_distinct"))
            .where(F.col("n_rows") > 1)
            .select(SESSION, F.col("n_rows").cast("bigint").alias("n_rows"), "n_users",
                    "n_channels",
                    (F.col("n_rows") - F.col("_n_distinct")).cast("bigint").alias("exact_repeats")))


def repeated_hits(hits: DataFrame) -> DataFrame:
    """Hits stored more than once with the same session and non-null ts."""
    return (hits.where(F.col("ts").isNotNull()).groupBy(SESSION, "ts")
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))


def session_duration_stats(hits: DataFrame) -> DataFrame:
    """First and last hit, hit counts and duration per session."""
    return (hits.where(F.col("ts").isNotNull()).groupBy(SESSION)
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("n_hits"),
                 F.count_distinct("ts").alias("n_distinct_ts"))
            .withColumn("duration_s", seconds_between("first_ts", "last_ts")))


def high_volume_sessions(hits: DataFrame, min_rows: int = 100) -> DataFrame:
    """Sessions with more than ``min_rows`` hit rows (null ts included)."""
    return (hits.groupBy(SESSION)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.to_date("ts")).alias("n_days"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("n_rows") > min_rows))


def _hits_per_session_day(hits: DataFrame, period) -> DataFrame:
    return (hits.where(F.col("ts").isNotNull())
            .groupBy(SESSION, period.alias("period"))
            .agg(F.count(F.lit(1)).alias("_hits")))


def daily_active_users(channels: DataFrame, hits: DataFrame) -> DataFrame:
    """Distinct users, sessions and hits per calendar day.

    A hit belongs to every user with a channel row for its session. Hits are
    first reduced to (session, day) counts, so hot sessions are gone before
    the join to channel rows. After the join each (session, day) has one row
    per channel row; its session and hit counts are taken from the first of
    them, so one aggregate gives all three columns.
    """
    per_day = _hits_per_session_day(hits, F.to_date("ts"))
    joined = per_day.join(channels.select(SESSION, "userId"), SESSION)
    first = F.row_number().over(Window.partitionBy(SESSION, "period").orderBy("userId")) == 1
    return (joined.withColumn("_first", first)
            .groupBy("period")
            .agg(F.count_distinct("userId").alias("n_users"),
                 F.count_if("_first").alias("n_sessions"),
                 F.sum(F.when(F.col("_first"), F.col("_hits"))).cast("bigint").alias("n_hits"))
            .select(F.col("period").alias("day"), "n_users", "n_sessions", "n_hits"))


def approx_distinct_users_per_week(channels: DataFrame, hits: DataFrame,
                                   rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users with a hit per week.

    ``rsd`` is the relative standard deviation of the sketch; at 0.01
    (2^16 registers, about 50 KB per week) the error stays far inside 5% of
    the exact count, and the sketches merge map-side like any aggregate.
    """
    per_week = (hits.where(F.col("ts").isNotNull())
                .select(SESSION, week_start_ts("ts").alias("week_start")).distinct())
    users = channels.select(SESSION, "userId")
    return (per_week.join(users, SESSION)
            .groupBy("week_start")
            .agg(F.approx_count_distinct("userId", rsd).alias("approx_users")))


def weekly_channel_sessions(summary: DataFrame) -> DataFrame:
    """Summary rows, distinct sessions and distinct users per week and channel;
    null channel is a group of its own."""
    return (summary.groupBy("session_week", "channel")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(SESSION).alias("n_sessions"),
                 F.count_distinct("userId").alias("n_users")))


def channel_share_by_week(summary: DataFrame) -> DataFrame:
    """Each channel's share of a week's summary rows.

    The window runs over the (week, channel) counts, a handful of rows per week.
    """
    counts = summary.groupBy("session_week", "channel").agg(F.count(F.lit(1)).alias("n_rows"))
    week_total = F.sum("n_rows").over(Window.partitionBy("session_week"))
    return counts.withColumn("share", F.col("n_rows") / week_total)


def user_first_touch_channel(summary: DataFrame) -> DataFrame:
    """Each user's channel at their first session (ties: sessionId, then
    channel with null first) and their number of distinct sessions."""
    first = F.min(F.struct(F.col("session_timestamp"), F.col(SESSION), F.col("channel")))
    return (summary.groupBy("userId")
            .agg(first.alias("_first"), F.count_distinct(SESSION).alias("n_sessions"))
            .select("userId", F.col(f"_first.{SESSION}").alias("first_session_id"),
                    F.col("_first.session_timestamp").alias("first_ts"),
                    F.col("_first.channel").alias("channel"), "n_sessions"))


def weekly_retention_cohorts(summary: DataFrame) -> DataFrame:
    """Users active in each week after the week of their first session."""
    active = summary.select("userId", "session_week").distinct()
    cohort = active.groupBy("userId").agg(F.min("session_week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks_since = (F.datediff(F.to_date("session_week"), F.to_date("cohort_week")) / 7).cast("int")
    return (active.join(cohort, "userId")
            .groupBy("cohort_week", weeks_since.alias("weeks_since"))
            .agg(F.count(F.lit(1)).alias("n_users"))
            .join(sizes, "cohort_week")
            .select("cohort_week", "weeks_since", "n_users", "cohort_size"))


def weekly_user_growth(summary: DataFrame) -> DataFrame:
    """Active users of every week from the first to the last, split into new,
    retained (active the week before too) and returning, and the users lost
    since the week before.

    The summary is reduced to one row per user and week first, so a user with
    many sessions costs one row per week in the window.
    """
    week, next_week = F.col("session_week"), F.col("session_week") + F.expr("interval 7 days")
    by_user = Window.partitionBy("userId").orderBy("session_week")
    active = (summary.where(F.col("userId").isNotNull()).select("userId", "session_week").distinct()
              .withColumn("_before", F.lag("session_week").over(by_user))
              .withColumn("_after", F.lead("session_week").over(by_user)))
    kind = (F.when(F.col("_before").isNull(), F.lit("new"))
            .when(F.col("_before") + F.expr("interval 7 days") == week, F.lit("retained"))
            .otherwise(F.lit("returning")))
    leaves = F.when(~F.col("_after").eqNullSafe(next_week),
                    F.struct(next_week.alias("session_week"), F.lit("lost").alias("kind")))
    moves = F.array_compact(F.array(F.struct(week.alias("session_week"), kind.alias("kind")), leaves))
    counts = (active.select(F.explode(moves).alias("_m")).groupBy("_m.session_week")
              .agg(*[F.count_if(F.col("_m.kind") == k).alias(f"n_{k}")
                     for k in ("new", "retained", "returning", "lost")]))
    weeks = (active.agg(F.min("session_week").alias("_lo"), F.max("session_week").alias("_hi"))
             .where(F.col("_lo").isNotNull())
             .select(F.explode(F.sequence("_lo", "_hi", F.expr("interval 7 days"))).alias("session_week")))
    n = {k: F.coalesce(F.col(f"n_{k}"), F.lit(0)) for k in ("new", "retained", "returning", "lost")}
    return (weeks.join(counts, "session_week", "left")
            .select("session_week", (n["new"] + n["retained"] + n["returning"]).alias("n_active"),
                    *[column.alias(f"n_{k}") for k, column in n.items()]))
