"""Session results kept current while staged session files stream in.

Both streams load complete file deliveries into the raw tables exactly as the
file-load stream does, then update their result for only what the load
touched: the sessions with new rows (summary) or the days with new hits
(daily counts). Results are partitioned (by a session-hash bucket, or kept
as one small table of days) and republished through staged copies, so a
replayed micro-batch recomputes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import week_start_ts
from tidemark.operators import sessions as ops
from tidemark.plans.staging import (
    CHANNEL_SCHEMA, CHANNEL_TABLE, CHECKED_LINES_CTE, LOAD, SESSIONS_END_TO_END_SQL, TIMESTAMP_SCHEMA,
    TIMESTAMP_TABLE, seed_raw_tables,
)
from tidemark.session import new_workspace
from tidemark.sinks.tables import (
    overwrite_partitions, path_exists, read_stored, replace_table, table_location,
)
from tidemark.streaming.runner import table_stream_source
from tidemark.streaming.loads import stream_staged_files

BUCKET = "bucket"
LAYOUT = "state.summary_layout"
LAYOUT_SCHEMA = T.StructType([T.StructField("buckets", T.IntegerType())])
FIRST_HITS = "state.first_hits"
SESSION_CHANNELS = "state.session_channels"
DAY_SESSION_HITS = "state.day_session_hits"
SUMMARY = "analytics.session_summary"
DAILY = "analytics.daily_hit_counts"

SUMMARY_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("sessionId", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("session_timestamp", T.TimestampNTZType()),
    T.StructField("session_week", T.TimestampNTZType()), T.StructField(BUCKET, T.IntegerType())])
FIRST_SCHEMA = T.StructType([
    T.StructField("sessionId", T.StringType()), T.StructField("first_ts", T.TimestampNTZType()),
    T.StructField(BUCKET, T.IntegerType())])
SESSION_CHANNEL_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("sessionId", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField(BUCKET, T.IntegerType()),
    T.StructField(LOAD, T.StringType())])
DAY_SESSION_SCHEMA = T.StructType([
    T.StructField("sessionId", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("day", T.DateType()), T.StructField(LOAD, T.StringType())])
DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("n_hits", T.LongType()),
    T.StructField("n_sessions", T.LongType())])


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("sessionId"), F.lit(buckets)).cast("int")


def _raw(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (read_stored(spark, table_location(root, CHANNEL_TABLE), CHANNEL_SCHEMA),
            read_stored(spark, table_location(root, TIMESTAMP_TABLE), TIMESTAMP_SCHEMA))


def _summary_rows(channels: DataFrame, first: DataFrame, buckets: int) -> DataFrame:
    return (channels.select("userId", "sessionId", "channel")
            .join(first.select("sessionId", F.col("first_ts").alias("session_timestamp")), "sessionId")
            .select("userId", "sessionId", "channel", "session_timestamp",
                    week_start_ts("session_timestamp").alias("session_week"))
            .withColumn(BUCKET, _bucket(buckets)))


def _session_channels(channels: DataFrame, buckets: int) -> DataFrame:
    return channels.select("userId", "sessionId", "channel", LOAD).withColumn(BUCKET, _bucket(buckets))


def build_summary_state(spark: SparkSession, root: str, buckets: int) -> None:
    """Initial state from the raw tables as loaded: channel rows and first
    hits keyed by session bucket, and the summary."""
    channels, hits = _raw(spark, root)
    replace_table(spark.createDataFrame([(buckets,)], LAYOUT_SCHEMA), table_location(root, LAYOUT))
    overwrite_partitions(_session_channels(channels, buckets), table_location(root, SESSION_CHANNELS),
                         [BUCKET, LOAD], staged=False)
    first = ops.first_hits(hits).select("sessionId", "first_ts").withColumn(BUCKET, _bucket(buckets))
    replace_table(first, table_location(root, FIRST_HITS), [BUCKET])
    first = read_stored(spark, table_location(root, FIRST_HITS), FIRST_SCHEMA)
    replace_table(_summary_rows(channels, first, buckets), table_location(root, SUMMARY), [BUCKET])


def _in_buckets(df: DataFrame, buckets: list[int]) -> DataFrame:
    """Rows of the listed session buckets; the literal list prunes partitions."""
    return df.where(F.col(BUCKET).isin(buckets))


def update_summary(spark: SparkSession, root: str, load_id: str) -> None:
    """Revise the summary for the sessions that load ``load_id`` touched: a
    new channel row, or a new hit that may move the first hit and week.

    Only the session buckets the load touched are read and rewritten.
    """
    channels, hits = _raw(spark, root)
    new_ch = channels.where(F.col(LOAD) == load_id)
    new_hits = hits.where(F.col(LOAD) == load_id)
    count = read_stored(spark, table_location(root, LAYOUT), LAYOUT_SCHEMA).first().buckets
    overwrite_partitions(_session_channels(new_ch, count), table_location(root, SESSION_CHANNELS),
                         [BUCKET, LOAD], staged=False)
    touched = (new_ch.select("sessionId").unionByName(new_hits.select("sessionId")).distinct()
               .withColumn(BUCKET, _bucket(count)))
    buckets = [r[BUCKET] for r in touched.select(BUCKET).distinct().collect()]
    if not buckets:
        return
    sessions = touched.select("sessionId")
    first_path = table_location(root, FIRST_HITS)
    current_first = _in_buckets(read_stored(spark, first_path, FIRST_SCHEMA), buckets)
    arrivals = ops.first_hits(new_hits).select("sessionId", "first_ts").withColumn(BUCKET, _bucket(count))
    next_first = (current_first.unionByName(arrivals).groupBy(BUCKET, "sessionId")
                  .agg(F.min("first_ts").alias("first_ts")).select("sessionId", "first_ts", BUCKET))
    overwrite_partitions(next_first, first_path, [BUCKET])
    first = (_in_buckets(read_stored(spark, first_path, FIRST_SCHEMA), buckets)
             .join(sessions, "sessionId", "left_semi"))
    rows = (_in_buckets(read_stored(spark, table_location(root, SESSION_CHANNELS),
                                    SESSION_CHANNEL_SCHEMA), buckets)
            .join(sessions, "sessionId", "left_semi"))
    fresh = _summary_rows(rows, first, count)
    summary_path = table_location(root, SUMMARY)
    kept = (_in_buckets(read_stored(spark, summary_path, SUMMARY_SCHEMA), buckets)
            .join(sessions, "sessionId", "left_anti"))
    overwrite_partitions(kept.unionByName(fresh.select(*kept.columns)), summary_path, [BUCKET])


def stream_summary(spark: SparkSession, source: str, root: str,
                   max_files_per_trigger: int | None = None, pattern: str | None = None,
                   buckets: int = 32) -> DataFrame:
    """Keep the summary under ``root`` current while staged lines arrive at
    ``source``; the raw tables under ``root`` are the loaded state.

    A micro-batch rewrites the session buckets it touches. Choose ``buckets``
    so that one bucket of the summary is a few hundred MB; the number is
    stored when the summary is first built and holds from then on.
    """
    if not path_exists(spark, table_location(root, SUMMARY)):
        build_summary_state(spark, root, buckets)
    stream_staged_files(spark, source, root, lambda load_id: update_summary(spark, root, load_id),
                        max_files_per_trigger, pattern)
    return read_stored(spark, table_location(root, SUMMARY), SUMMARY_SCHEMA).drop(BUCKET)


def stream_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start from the loaded session tables and stream the staged files in."""
    root = new_workspace(spark, "stream-session-summary")
    seed_raw_tables(spark, tables_dir, root)
    folder, pattern = table_stream_source(spark, tables_dir, "staged_csv_lines")
    return stream_summary(spark, folder, root, pattern=pattern)


def update_daily_counts(spark: SparkSession, root: str, load_id: str) -> None:
    """Recount the days that load ``load_id`` added hits to; late hits count
    toward their own day. Per-(day, session) hit counts are kept by day, so
    only the touched days are read."""
    _, hits = _raw(spark, root)
    new = (hits.where((F.col(LOAD) == load_id) & F.col("ts").isNotNull())
           .groupBy(F.to_date("ts").alias("day"), "sessionId")
           .agg(F.count(F.lit(1)).alias("n")).withColumn(LOAD, F.lit(load_id)))
    state_path = table_location(root, DAY_SESSION_HITS)
    overwrite_partitions(new, state_path, ["day", LOAD], staged=False)
    days = [r["day"] for r in new.select("day").distinct().collect()]
    if not days:
        return
    recount = (read_stored(spark, state_path, DAY_SESSION_SCHEMA).where(F.col("day").isin(days))
               .groupBy("day").agg(F.sum("n").cast("bigint").alias("n_hits"),
                                   F.count_distinct("sessionId").alias("n_sessions")))
    path = table_location(root, DAILY)
    current = read_stored(spark, path, DAILY_SCHEMA) if path_exists(spark, path) \
        else spark.createDataFrame([], DAILY_SCHEMA)
    replace_table(current.where(~F.col("day").isin(days)).unionByName(recount), path)


def stream_daily_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count accepted staged hits and sessions per day as timestamp files stream in."""
    root = new_workspace(spark, "stream-daily-hits")
    folder, pattern = table_stream_source(spark, tables_dir, "staged_csv_lines")
    stream_staged_files(spark, folder, root,
                        lambda load_id: update_daily_counts(spark, root, load_id), pattern=pattern)
    path = table_location(root, DAILY)
    if not path_exists(spark, path):
        return spark.createDataFrame([], DAILY_SCHEMA)
    return read_stored(spark, path, DAILY_SCHEMA)


# SQL (DuckDB) stating the expected result: the final results the streams must end with.
STREAM_SESSION_SUMMARY_SQL = SESSIONS_END_TO_END_SQL
STREAM_DAILY_HIT_COUNTS_SQL = CHECKED_LINES_CTE + """
SELECT CAST(ts AS DATE) AS day, count(*) AS n_hits, count(DISTINCT sessionId) AS n_sessions
FROM timestamp_rows WHERE ts IS NOT NULL GROUP BY 1
"""
