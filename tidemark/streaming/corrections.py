"""Corrections to the loaded channel table from files that are sent again.

A resent file takes effect as a whole, and only once all its lines are there.
Each micro-batch checks the deliveries it completes and stores their lines;
lines of incomplete deliveries wait for the next one. All state is keyed by
micro-batch, so a replayed one rewrites what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.keyed import latest_per_key, upsert_rows
from tidemark.plans.staging import CHANNEL_CORRECTIONS_SQL, CHANNEL_TABLE
from tidemark.session import new_workspace
from tidemark.sinks.tables import held, overwrite_partitions, read_stored, replace_table, table_location
from tidemark.sources import staged_csv as csv
from tidemark.sources.tables import read_table
from tidemark.streaming.loads import LINE_SCHEMA
from tidemark.streaming.runner import file_stream, run_available, table_stream_source

EPOCH = "epoch"
RESENT_SCHEMA = T.StructType([*LINE_SCHEMA.fields, T.StructField("file_lines", T.LongType())])
_EPOCH_FIELD = T.StructField(EPOCH, T.LongType())
WAITING_SCHEMA = T.StructType([*RESENT_SCHEMA.fields, _EPOCH_FIELD])
FILES_SCHEMA = T.StructType([LINE_SCHEMA["file_name"], LINE_SCHEMA["staged_at"], _EPOCH_FIELD])
CORRECTION_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("sessionId", T.StringType()),
    T.StructField("channel", T.StringType()), *FILES_SCHEMA.fields[:2], LINE_SCHEMA["line_no"], _EPOCH_FIELD])
WAITING = "state.resent_waiting"
FILES = "state.resent_files"
CORRECTIONS = "state.channel_corrections"
REJECTS = "quarantine.resent_rejects"


def collect_corrections(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                        pattern: str | None = None) -> None:
    """Read the resent lines that have arrived at ``source`` into the state under ``root``."""
    def handle(batch: DataFrame, epoch: int) -> None:
        def write(rows: DataFrame, table: str) -> None:
            overwrite_partitions(rows.withColumn(EPOCH, F.lit(epoch).cast("long")), table_location(root, table),
                                 [EPOCH], staged=False)

        waiting = read_stored(spark, table_location(root, WAITING), WAITING_SCHEMA).where(F.col(EPOCH) == epoch - 1)
        lines = waiting.drop(EPOCH).unionByName(batch.select(*RESENT_SCHEMA.names))
        with held(lines, table_location(root, WAITING)) as lines:
            complete = csv.complete_deliveries(lines)
            write(lines.join(complete, csv.DELIVERY, "left_anti"), WAITING)
            checked = csv.checked_lines(lines.join(complete, csv.DELIVERY, "left_semi")).where("kind = 'channel'")
            write(checked.where("reason is not null").select(*csv.DELIVERY, "line_no", "line", "reason"), REJECTS)
            write(checked.where("reason is null").select(*CORRECTION_SCHEMA.names[:-1]), CORRECTIONS)
            write(complete, FILES)

    run_available(file_stream(spark, source, RESENT_SCHEMA, max_files_per_trigger, pattern), handle,
                  f"{root}/_checkpoints/channel-corrections")


def incomplete_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that still lack lines, with the lines there are."""
    waiting = read_stored(spark, table_location(root, WAITING), WAITING_SCHEMA)
    last = waiting.groupBy(*csv.DELIVERY).agg(F.max(EPOCH).alias(EPOCH))
    done = read_stored(spark, table_location(root, FILES), FILES_SCHEMA)
    return (waiting.join(last, [*csv.DELIVERY, EPOCH], "left_semi").join(done, csv.DELIVERY, "left_anti")
            .groupBy(*csv.DELIVERY).agg(F.count_distinct("line_no").alias("n_lines"),
                                        F.max("file_lines").alias("file_lines")))


def corrected_channels(spark: SparkSession, channels: DataFrame, root: str) -> DataFrame:
    """``channels`` with the sessions replaced that a resent file corrects: the
    earliest complete delivery of each name counts, the latest line of each session wins."""
    firsts = csv.first_deliveries(read_stored(spark, table_location(root, FILES), FILES_SCHEMA))
    lines = (read_stored(spark, table_location(root, CORRECTIONS), CORRECTION_SCHEMA)
             .join(firsts, csv.DELIVERY, "left_semi").drop(EPOCH))
    winners = latest_per_key(lines, ["sessionId"], ["staged_at", "file_name", "line_no"])
    return upsert_rows(channels.select("userId", "sessionId", "channel"), winners, ["sessionId"])


def stream_channel_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the resent files and store the corrected channel table."""
    root = new_workspace(spark, "channel-corrections")
    folder, pattern = table_stream_source(spark, tables_dir, "resent_csv_lines")
    collect_corrections(spark, folder, root, pattern=pattern)
    corrected = corrected_channels(spark, read_table(spark, tables_dir, "user_session_channel"), root)
    return replace_table(corrected.select("userId", "sessionId", "channel"), table_location(root, CHANNEL_TABLE))


STREAM_CHANNEL_CORRECTIONS_SQL = CHANNEL_CORRECTIONS_SQL
