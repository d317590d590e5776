"""Streaming versions of the three loads: staged session files, quote
upserts and one-day price batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.keyed import latest_per_key, merge_newer
from tidemark.operators.prices import PRICE_COLUMNS, checked_for_upsert, float_bars, rejected
from tidemark.plans.batches import BACKFILL_PRICE_DAYS_SQL, DAY_COLUMNS
from tidemark.plans.prices import UPSERT_PRICES_SQL
from tidemark.plans.staging import (
    CHANNEL_SCHEMA, CHANNEL_TABLE, CHECKED_LINES_CTE, LOAD, TIMESTAMP_SCHEMA, TIMESTAMP_TABLE,
)
from tidemark.session import new_workspace
from tidemark.sinks.tables import (
    ensure_table, held, overwrite_partitions, read_stored, table_location,
)
from tidemark.sources import batches as b
from tidemark.sources.tables import read_table
from tidemark.streaming.deliveries import LineLoader
from tidemark.streaming.runner import file_stream, run_available, table_stream_source

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("staged_at", T.TimestampNTZType())])
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType())])
BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("logical_ts", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType())]
    + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("open", "high", "low", "close", "adj_close")]
    + [T.StructField("volume", T.ArrayType(T.LongType()))])
MONTH = "month"


def _month(c) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM")


def _in_months_of(rows: DataFrame) -> F.Column:
    """The months of ``rows`` as literals, which prune the partitions of a target."""
    return F.col(MONTH).isin([month for (month,) in rows.select(MONTH).distinct().collect()])


# Staged session files ------------------------------------------------------

def stream_staged_files(spark: SparkSession, source: str, root: str, on_load=None,
                        max_files_per_trigger: int | None = None,
                        pattern: str | None = None) -> None:
    """Load staged CSV lines arriving at ``source`` into the raw session
    tables under ``root``, each file name once, until the input is drained.

    ``on_load(load_id)`` runs after each micro-batch, for state kept on top
    of the raw tables. Stopping and restarting at any point loses and
    repeats nothing: progress is in the checkpoint and every write is keyed
    by the micro-batch.
    """
    ensure_table(spark, table_location(root, CHANNEL_TABLE), CHANNEL_SCHEMA, [LOAD])
    ensure_table(spark, table_location(root, TIMESTAMP_TABLE), TIMESTAMP_SCHEMA, [LOAD])
    loader = LineLoader(spark, root, LINE_SCHEMA)

    def handle(batch: DataFrame, epoch: int) -> None:
        load_id = f"epoch-{epoch}"
        loader.apply(batch, epoch, load_id)
        if on_load is not None:
            on_load(load_id)

    run_available(file_stream(spark, source, LINE_SCHEMA, max_files_per_trigger, pattern), handle,
                  f"{root}/_checkpoints/staged-files")


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of both raw tables that came from staged files, with their kind."""
    channels = read_stored(spark, table_location(root, CHANNEL_TABLE), CHANNEL_SCHEMA)
    hits = read_stored(spark, table_location(root, TIMESTAMP_TABLE), TIMESTAMP_SCHEMA)
    return (channels.where(F.col("file_name").isNotNull())
            .select(F.lit("channel").alias("kind"), "file_name", "line_no", "userId",
                    "sessionId", "channel", F.lit(None).cast("timestamp_ntz").alias("ts"))
            .unionByName(hits.where(F.col("file_name").isNotNull())
                         .select(F.lit("timestamp").alias("kind"), "file_name", "line_no",
                                 F.lit(None).cast("bigint").alias("userId"), "sessionId",
                                 F.lit(None).cast("string").alias("channel"), "ts")))


def stream_session_file_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the staged lines into both raw tables; returns every loaded row."""
    root = new_workspace(spark, "stream-session-files")
    folder, pattern = table_stream_source(spark, tables_dir, "staged_csv_lines")
    stream_staged_files(spark, folder, root, pattern=pattern)
    return loaded_rows(spark, root)


# Quote upserts ----------------------------------------------------------------

def stream_upserts(spark: SparkSession, source: str, target_path: str, root: str,
                   max_files_per_trigger: int | None = None, pattern: str | None = None) -> DataFrame:
    """Upsert quote responses arriving at ``source`` into the month-partitioned
    price table at ``target_path`` (with provenance columns ``_src_at`` and
    ``_src_id``). Per key the newest response wins whatever the batch order;
    a replayed batch rewrites the same rows."""
    provenance = ["_src_at", "_src_id"]

    def handle(batch: DataFrame, epoch: int) -> None:
        with held(checked_for_upsert(batch), target_path) as checked:
            winners = (latest_per_key(float_bars(checked), ["symbol", "date"], ["requested_at", "response_id"])
                       .withColumnRenamed("requested_at", "_src_at")
                       .withColumnRenamed("response_id", "_src_id").withColumn(MONTH, _month("date")))
            with held(winners, target_path) as incoming:
                current = spark.read.parquet(target_path).where(_in_months_of(incoming))
                merged = merge_newer(current, incoming.select(*current.columns), ["symbol", "date"], provenance)
                overwrite_partitions(merged, target_path, [MONTH])
            overwrite_partitions(rejected(checked).withColumn("epoch", F.lit(epoch)),
                                 table_location(root, "quarantine.quote_rejects"), ["epoch"])

    run_available(file_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger, pattern), handle,
                  f"{root}/_checkpoints/quote-upserts")
    return spark.read.parquet(target_path).select(*PRICE_COLUMNS)


def seed_tracked_prices(history: DataFrame, path: str) -> None:
    """Stored bars as a month-partitioned table with empty provenance."""
    (history.select(*PRICE_COLUMNS,
                    F.lit(None).cast("timestamp_ntz").alias("_src_at"),
                    F.lit(None).cast("bigint").alias("_src_id"))
     .withColumn(MONTH, _month("date")).hint("rebalance", MONTH)
     .write.partitionBy(MONTH).parquet(path))


def stream_quote_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream quote responses into a copy of price_history; returns the final table."""
    root = new_workspace(spark, "stream-quote-upserts")
    target = table_location(root, "raw_data.stock_data")
    seed_tracked_prices(read_table(spark, tables_dir, "price_history"), target)
    folder, pattern = table_stream_source(spark, tables_dir, "quote_responses")
    return stream_upserts(spark, folder, target, root, pattern=pattern)


# One-day price batches -----------------------------------------------------------

DAY_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in ("open", "close", "high", "low")]
    + [T.StructField("volume", T.LongType()), T.StructField("symbol", T.StringType()),
       T.StructField("_fetched_at", T.TimestampNTZType()), T.StructField("_batch_id", T.LongType()),
       T.StructField(MONTH, T.StringType())])


def stream_day_batches(spark: SparkSession, source: str, target_path: str, root: str,
                       max_files_per_trigger: int | None = None,
                       pattern: str | None = None) -> DataFrame:
    """Apply column batches arriving at ``source`` to the day table at
    ``target_path``: each usable batch replaces its (symbol, run date) unless
    a later-fetched batch is already there."""
    ensure_table(spark, target_path, DAY_SCHEMA, [MONTH])
    provenance = ["_fetched_at", "_batch_id"]

    def handle(batch: DataFrame, epoch: int) -> None:
        bars = latest_per_key(b.unpack(batch), ["symbol", "run_date"], ["fetched_at", "batch_id"])
        winners = bars.select(F.col("run_date").alias("date"), "open", "close", "high", "low",
                               "volume", "symbol", F.col("fetched_at").alias("_fetched_at"),
                               F.col("batch_id").alias("_batch_id")).withColumn(MONTH, _month("date"))
        with held(winners, target_path) as incoming:
            current = read_stored(spark, target_path, DAY_SCHEMA).where(_in_months_of(incoming))
            merged = merge_newer(current, incoming.select(*current.columns), ["symbol", "date"], provenance)
            overwrite_partitions(merged, target_path, [MONTH])

    run_available(file_stream(spark, source, BATCH_SCHEMA, max_files_per_trigger, pattern), handle,
                  f"{root}/_checkpoints/day-batches")
    return read_stored(spark, target_path, DAY_SCHEMA).select(*DAY_COLUMNS)


def stream_price_day_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the column batches into an empty day table; returns the final table."""
    root = new_workspace(spark, "stream-price-days")
    folder, pattern = table_stream_source(spark, tables_dir, "column_batches")
    return stream_day_batches(spark, folder, table_location(root, "raw_data.stock_price"), root,
                              pattern=pattern)


# SQL (DuckDB) stating the expected result: the final tables the streams must end with.
STREAM_SESSION_FILE_LOADS_SQL = CHECKED_LINES_CTE + """
SELECT 'channel' AS kind, file_name, line_no, userId, sessionId, channel,
       CAST(NULL AS TIMESTAMP) AS ts FROM channel_rows
UNION ALL
SELECT 'timestamp', file_name, line_no, CAST(NULL AS BIGINT), sessionId, CAST(NULL AS VARCHAR), ts
FROM timestamp_rows
"""

STREAM_QUOTE_UPSERTS_SQL = UPSERT_PRICES_SQL
STREAM_PRICE_DAY_LOADS_SQL = BACKFILL_PRICE_DAYS_SQL
