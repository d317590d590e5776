"""Staged CSV files delivered as lines: parsing and validation for the two
raw session tables.

Input rows are (line_id, file_name, line_no, line, staged_at); line 1 of a
file is its header and names the columns. A delivery is one (file_name,
staged_at); when a name is delivered more than once only its earliest
delivery is loaded.

Lines are split in the JVM with regular expressions. Each data line needs
its delivery's header: headers are one row per delivery, a small side that
adaptive execution broadcasts once its real size is known; when it is not
small, the join runs as a shuffle join whose skewed partitions (one large
file) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.csv import split_csv_line
from tidemark.functions.text import to_bigint

CHANNEL_PREFIX = "stage/user_session_channel/"
TIMESTAMP_PREFIX = "stage/session_timestamp/"
MAX_TEXT = 32
DEFAULT_CHANNEL = "direct"
TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
DELIVERY = ["file_name", "staged_at"]


def file_kind() -> Column:
    return (F.when(F.col("file_name").startswith(CHANNEL_PREFIX), F.lit("channel"))
            .when(F.col("file_name").startswith(TIMESTAMP_PREFIX), F.lit("timestamp")))


def _value(name: str) -> Column:
    pos = F.array_position(F.col("_header"), name)
    return F.get(F.col("_fields"), (pos - 1).cast("int"))


def headers_of(lines: DataFrame) -> DataFrame:
    """(file_name, staged_at, kind, _header) for every header line."""
    return (lines.withColumn("kind", file_kind()).where(F.col("kind").isNotNull())
            .where(F.col("line_no") == 1)
            .select(*DELIVERY, "kind", split_csv_line("line").alias("_header")))


def check_lines(data: DataFrame) -> DataFrame:
    """Validate data lines that carry ``kind`` and their delivery's parsed
    ``_header``: parsed values and the first failing rule as ``reason``
    (null when accepted)."""
    data = data.withColumn("_fields", split_csv_line("line"))
    user, session, ts_text = _value("userId"), _value("sessionId"), _value("ts")
    has_channel = F.array_contains(F.col("_header"), "channel")
    channel = F.when(has_channel, _value("channel")).otherwise(F.lit(DEFAULT_CHANNEL))
    ts = F.when(ts_text.rlike(TS_TEXT), ts_text.try_cast("timestamp_ntz"))
    bad_count = (F.col("_fields").isNull() | F.col("_header").isNull()
                 | (F.size("_fields") != F.size("_header")))
    is_channel = F.col("kind") == "channel"
    reason = (F.when(bad_count, F.lit("field_count"))
              .when(is_channel & user.isNull(), F.lit("null_user"))
              .when(is_channel & to_bigint(user).isNull(), F.lit("bad_user"))
              .when(session.isNull(), F.lit("null_session"))
              .when(F.length(session) > MAX_TEXT, F.lit("long_session"))
              .when(is_channel & (F.length(channel) > MAX_TEXT), F.lit("long_channel"))
              .when(~is_channel & ts_text.isNotNull() & (ts_text != "") & ts.isNull(),
                    F.lit("bad_ts")))
    return data.select("kind", "file_name", "line_no", "staged_at", "line",
                       to_bigint(user).alias("userId"), session.alias("sessionId"),
                       F.when(is_channel, channel).alias("channel"),
                       F.when(~is_channel, ts).alias("ts"), reason.alias("reason"))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every data line of both kinds checked against its delivery's header."""
    typed = lines.withColumn("kind", file_kind()).where(F.col("kind").isNotNull())
    headers = headers_of(lines).drop("kind")
    data = typed.where(F.col("line_no") > 1).join(headers, DELIVERY, "left")
    return check_lines(data)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """(file_name, staged_at) of the earliest delivery of each file name."""
    return lines.groupBy("file_name").agg(F.min("staged_at").alias("staged_at"))


def complete_deliveries(lines: DataFrame) -> DataFrame:
    """Deliveries that have every line from 1 to the ``file_lines`` their
    sender announced. Line numbers are made distinct before they are counted
    per file, so one large file is counted by many tasks."""
    return (lines.where(F.col("line_no").between(1, F.col("file_lines")))
            .groupBy(*DELIVERY, "line_no").agg(F.max("file_lines").alias("file_lines"))
            .groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("_n"), F.max("file_lines").alias("_announced"))
            .where(F.col("_n") == F.col("_announced")).select(*DELIVERY))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of real CSV files below ``folder``, in the form of staged
    lines: file_name (from ``stage/`` on), line_no, line, and the file's
    modification time as staged_at.

    Large files are read in splits. A line's number is its place in its split
    plus the number of lines in the splits before, so no task holds a file.
    """
    split = ["_path", "_start"]
    raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
           .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("staged_at"),
                   F.monotonically_increasing_id().alias("line_id")))
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (raw.groupBy(*split).agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    name = F.regexp_extract(F.url_decode("_path"), r"(stage/[^/]+/.*)\z", 1)
    return (raw.join(splits, split)
            .select("line_id", name.alias("file_name"),
                    (F.col("line_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line", "staged_at"))


def line_rejects(lines: DataFrame) -> DataFrame:
    """Every rejected data line of every delivery, with its reason."""
    return (checked_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "staged_at", "line", "reason"))


def accepted_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Accepted data lines of ``kind`` from the earliest delivery of each name."""
    firsts = first_deliveries(lines.where(file_kind() == kind))
    return (checked_lines(lines).where((F.col("kind") == kind) & F.col("reason").isNull())
            .join(firsts, DELIVERY, "left_semi"))


def channel_rows(lines: DataFrame) -> DataFrame:
    return accepted_lines(lines, "channel").select("file_name", "line_no", "userId",
                                                   "sessionId", "channel")


def timestamp_rows(lines: DataFrame) -> DataFrame:
    return accepted_lines(lines, "timestamp").select("file_name", "line_no", "sessionId", "ts")


def file_report(lines: DataFrame) -> DataFrame:
    """Per delivery: kind, data lines, accepted and rejected lines, and
    whether a delivery is skipped because an earlier one of its name exists."""
    deliveries = (lines.withColumn("kind", file_kind()).where(F.col("kind").isNotNull())
                  .groupBy(*DELIVERY).agg(F.first("kind").alias("kind")))
    counts = (checked_lines(lines).groupBy(*DELIVERY)
              .agg(F.count(F.lit(1)).alias("n_lines"),
                   F.count_if(F.col("reason").isNotNull()).alias("n_rejected")))
    firsts = first_deliveries(lines).withColumnRenamed("staged_at", "_first")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    n_rejected = F.coalesce(F.col("n_rejected"), F.lit(0)).cast("bigint")
    return (deliveries.join(counts, DELIVERY, "left").join(firsts, "file_name")
            .select("file_name", "staged_at", "kind", n_lines.alias("n_lines"),
                    (n_lines - n_rejected).alias("n_accepted"), n_rejected.alias("n_rejected"),
                    (F.col("staged_at") > F.col("_first")).alias("skipped")))


def late_hits(timestamp_rows_: DataFrame) -> DataFrame:
    """Loaded hits whose date is before the day in their file's name; files
    without a date in their name have none."""
    file_day = F.try_to_date(F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    hit_day = F.to_date("ts")
    return (timestamp_rows_.withColumn("_file_day", file_day)
            .where(F.col("ts").isNotNull() & (hit_day < F.col("_file_day")))
            .select("file_name", "line_no", "sessionId", "ts",
                    F.datediff(F.col("_file_day"), hit_day).cast("int").alias("days_late")))


CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "FAILFAST",
               "nullValue": "\\N", "emptyValue": ""}


def read_staged_csv(spark, path: str, schema: T.StructType) -> DataFrame:
    """Read staged CSV files (one header line, optional double quotes, doubled
    quotes inside) with a declared schema, binding columns by position.

    Adds ``file_name`` from the file metadata, so loads can skip files that
    are already loaded. A malformed row fails the read (FAILFAST).
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
            .withColumn("file_name", F.col("_metadata.file_path")))
