"""Loading staged session CSV files into the raw session tables, once per
file name, with rejected lines quarantined; and the end-to-end session job."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import sessions as session_ops
from tidemark.session import new_workspace
from tidemark.sinks.tables import (
    ensure_table, held, overwrite_partitions, read_stored, replace_table, table_location,
)
from tidemark.sources import staged_csv as csv
from tidemark.sources.tables import read_table

CHANNEL_TABLE = "raw_data.user_session_channel"
TIMESTAMP_TABLE = "raw_data.session_timestamp"
SUMMARY_TABLE = "analytics.session_summary"

# Raw tables keep the file and line each row came from, so a file name that
# is already loaded can be skipped and every row traced to its source. Each
# load writes its own partition ``load=<id>``: a repeated load with the same
# id overwrites that partition instead of adding rows twice.
LOAD = "load"
CHANNEL_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("sessionId", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField(LOAD, T.StringType())])
TIMESTAMP_SCHEMA = T.StructType([
    T.StructField("sessionId", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField(LOAD, T.StringType())])

# One row per delivery a load has seen, kept beside the raw table. It also
# remembers files that gave no rows, and later deliveries that were skipped.
FILES_SUFFIX = ".files"
FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("staged_at", T.TimestampNTZType()),
    T.StructField("loaded", T.BooleanType()), T.StructField("n_loaded", T.LongType()),
    T.StructField("n_rejected", T.LongType()), T.StructField(LOAD, T.StringType())])

_SCHEMAS = {"channel": CHANNEL_SCHEMA, "timestamp": TIMESTAMP_SCHEMA}


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_csv_lines")


def copy_into(spark: SparkSession, lines: DataFrame, kind: str, target_path: str,
              quarantine_path: str, load_id: str | None = None, force: bool = False) -> DataFrame:
    """Load the accepted lines of ``kind`` into the raw table at
    ``target_path`` as partition ``load=<load_id>``, skipping file names that
    other loads already hold (unless ``force``). Rejected lines of the newly
    loaded files go to the quarantine under the same load id.

    Returns the rows of this load. Running the same load id again rewrites
    the same partition, so a retried load never adds rows twice; a new load
    over the same lines adds nothing.
    """
    schema = _SCHEMAS[kind]
    load_id = load_id or uuid.uuid4().hex[:12]
    ensure_table(spark, target_path, schema, [LOAD])
    lines = lines.where(csv.file_kind() == kind)
    files_path = f"{target_path.rstrip('/')}{FILES_SUFFIX}"
    firsts = csv.first_deliveries(lines)
    if not force:
        seen = read_stored(spark, files_path, FILES_SCHEMA).where(F.col("loaded") & (F.col(LOAD) != load_id))
        firsts = firsts.join(seen.select("file_name"), "file_name", "left_anti")
    with held(csv.checked_lines(lines).join(firsts, csv.DELIVERY, "left_semi"), target_path) as checked:
        accepted, load = F.col("reason").isNull(), F.lit(load_id).alias(LOAD)
        # No input reads the partitions of this load, so they are written directly.
        overwrite_partitions(checked.where(accepted).select(*schema.names[:-1], load), target_path, [LOAD],
                             staged=False)
        overwrite_partitions(checked.where(~accepted).select("file_name", "line_no", "staged_at", "line", "reason", load),
                             quarantine_path, [LOAD], staged=False)
        counts = checked.groupBy(*csv.DELIVERY).agg(F.count_if(accepted).alias("n_loaded"),
                                                    F.count_if(~accepted).alias("n_rejected"))
        files = (lines.select(*csv.DELIVERY).distinct()
                 .join(firsts.withColumn("loaded", F.lit(True)), csv.DELIVERY, "left").join(counts, csv.DELIVERY, "left")
                 .select(*csv.DELIVERY, *[F.coalesce(c, F.lit(none)).alias(c) for c, none in
                                          (("loaded", False), ("n_loaded", 0), ("n_rejected", 0))], load))
        # Last, so that a load that breaks off leaves its files to be loaded again.
        overwrite_partitions(files, files_path, [LOAD], staged=False)
    return read_stored(spark, target_path, schema).where(F.col(LOAD) == load_id)


def _load(spark: SparkSession, tables_dir: str, kind: str, table: str) -> DataFrame:
    root = new_workspace(spark, f"load-{kind}")
    staged = copy_into(spark, _lines(spark, tables_dir), kind, table_location(root, table),
                       table_location(root, f"quarantine.staged_{kind}_rejects"))
    return staged


def load_session_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, validate and append staged channel files; returns the rows loaded."""
    staged = _load(spark, tables_dir, "channel", CHANNEL_TABLE)
    return staged.select("file_name", "line_no", "userId", "sessionId", "channel")


def load_session_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, validate and append staged timestamp files; returns the rows loaded."""
    staged = _load(spark, tables_dir, "timestamp", TIMESTAMP_TABLE)
    return staged.select("file_name", "line_no", "sessionId", "ts")


def load_new_files(spark: SparkSession, lines: DataFrame, root: str, load_id: str | None = None) -> None:
    """Append the new files among ``lines`` to both standing raw tables under
    ``root``. The two loads share no table and run side by side."""
    def load(kind: str, table: str) -> None:
        copy_into(spark, lines, kind, table_location(root, table),
                  table_location(root, f"quarantine.staged_{kind}_rejects"), load_id)

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(load, ("channel", "timestamp"), (CHANNEL_TABLE, TIMESTAMP_TABLE)))


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """The record of loaded files under ``root``, for loads named by their day:
    accepted and rejected lines of each file and its later, skipped deliveries."""
    def record(table: str) -> DataFrame:
        files = read_stored(spark, table_location(root, table) + FILES_SUFFIX, FILES_SCHEMA)
        return files.withColumn("table_name", F.lit(table.split(".")[-1]))

    loaded = F.col("loaded")
    return (record(CHANNEL_TABLE).unionByName(record(TIMESTAMP_TABLE)).groupBy("file_name", "table_name")
            .agg(F.max(F.when(loaded, F.to_date(LOAD))).alias("loaded_on"),
                 F.sum(F.when(loaded, F.col("n_loaded"))).alias("n_loaded"),
                 F.sum(F.when(loaded, F.col("n_rejected"))).alias("n_rejected"),
                 F.count_if(~loaded).alias("n_skipped")))


def daily_session_file_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One load per staging day into the same two raw tables, oldest first;
    returns the record of loaded files."""
    root = new_workspace(spark, "daily-session-files")
    lines = _lines(spark, tables_dir)
    staged_at = F.col("staged_at")
    for (day,) in lines.select(F.to_date(staged_at).alias("day")).distinct().orderBy("day").collect():
        of_day = lines.where((staged_at >= F.lit(day)) & (staged_at < F.lit(day + timedelta(days=1))))
        load_new_files(spark, of_day, root, str(day))
    return loaded_files(spark, root)


def staged_session_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted staged channel lines whose session is loaded with another user
    or channel, one row per line and differing pair. Resent files count only
    when complete."""
    resent = read_table(spark, tables_dir, "resent_csv_lines")
    whole = resent.join(csv.complete_deliveries(resent), csv.DELIVERY, "left_semi").drop("file_lines")
    staged = csv.channel_rows(_lines(spark, tables_dir).unionByName(whole))
    pairs = (read_table(spark, tables_dir, "user_session_channel")
             .select("sessionId", F.col("userId").alias("loaded_userId"), F.col("channel").alias("loaded_channel"))
             .distinct())
    same = F.col("userId").eqNullSafe(F.col("loaded_userId")) & F.col("channel").eqNullSafe(F.col("loaded_channel"))
    return (staged.join(pairs, "sessionId").where(~same)
            .select("file_name", "line_no", "sessionId", "userId", "channel", "loaded_userId", "loaded_channel"))


def csv_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv.line_rejects(_lines(spark, tables_dir))


def staged_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv.file_report(_lines(spark, tables_dir))


def late_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv.late_hits(csv.timestamp_rows(_lines(spark, tables_dir)))


def seed_raw_tables(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Working copies of the two loaded session tables under ``root``."""
    channels = read_table(spark, tables_dir, "user_session_channel")
    hits = read_table(spark, tables_dir, "session_timestamp")
    (channels.select("userId", "sessionId", "channel",
                     F.lit(None).cast("string").alias("file_name"),
                     F.lit(None).cast("bigint").alias("line_no"), F.lit("seed").alias(LOAD))
     .write.partitionBy(LOAD).parquet(table_location(root, CHANNEL_TABLE)))
    (hits.select("sessionId", "ts", F.lit(None).cast("string").alias("file_name"),
                 F.lit(None).cast("bigint").alias("line_no"), F.lit("seed").alias(LOAD))
     .write.partitionBy(LOAD).parquet(table_location(root, TIMESTAMP_TABLE)))


def load_files(spark: SparkSession, tables_dir: str, warehouse: str) -> DataFrame:
    """Load the staged files into the standing raw tables of ``warehouse`` and
    rebuild its session summary."""
    return load_and_summarize(spark, _lines(spark, tables_dir), warehouse)


def load_and_summarize(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load staged files into both raw tables under ``root``, then rebuild the
    session summary over old and new rows together."""
    load_new_files(spark, lines, root)
    channels = read_stored(spark, table_location(root, CHANNEL_TABLE), CHANNEL_SCHEMA)
    hits = read_stored(spark, table_location(root, TIMESTAMP_TABLE), TIMESTAMP_SCHEMA)
    return replace_table(session_ops.session_summary(channels, hits),
                         table_location(root, SUMMARY_TABLE))


def sessions_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_workspace(spark, "sessions-end-to-end")
    seed_raw_tables(spark, tables_dir, root)
    return load_and_summarize(spark, _lines(spark, tables_dir), root)


# SQL (DuckDB) stating the expected result.

_FIELD = '("([^"]|"")*"|[^,"]*)'
CHECKED_LINES_CTE = f"""
WITH l AS (
  SELECT *, CASE WHEN starts_with(file_name, 'stage/user_session_channel/') THEN 'channel'
                 WHEN starts_with(file_name, 'stage/session_timestamp/') THEN 'timestamp' END AS kind,
         ',' || regexp_replace(line, '\\r$', '') AS pre
  FROM staged_csv_lines),
p AS (
  SELECT *, CASE WHEN regexp_full_match(pre, '(,{_FIELD})+')
                 THEN list_transform(regexp_extract_all(pre, ',{_FIELD}', 1),
                        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"')
                                       WHEN f = '' THEN NULL ELSE f END) END AS fields
  FROM l WHERE kind IS NOT NULL),
h AS (SELECT file_name, staged_at, fields AS header FROM p WHERE line_no = 1),
d AS (SELECT p.*, h.header FROM p LEFT JOIN h ON p.file_name = h.file_name
        AND p.staged_at = h.staged_at WHERE p.line_no > 1),
v AS (SELECT d.*, fields[list_position(header, 'userId')] AS u,
             fields[list_position(header, 'sessionId')] AS s,
             CASE WHEN list_contains(header, 'channel') THEN fields[list_position(header, 'channel')]
                  ELSE 'direct' END AS c,
             fields[list_position(header, 'ts')] AS t
      FROM d),
r AS (
  SELECT v.*, CASE
    WHEN fields IS NULL OR header IS NULL OR len(fields) <> len(header) THEN 'field_count'
    WHEN kind = 'channel' AND u IS NULL THEN 'null_user'
    WHEN kind = 'channel' AND NOT coalesce(regexp_full_match(u, '[+-]?[0-9]+')
                                           AND TRY_CAST(u AS BIGINT) IS NOT NULL, false) THEN 'bad_user'
    WHEN s IS NULL THEN 'null_session'
    WHEN length(s) > 32 THEN 'long_session'
    WHEN kind = 'channel' AND length(c) > 32 THEN 'long_channel'
    WHEN kind = 'timestamp' AND t IS NOT NULL AND t <> ''
         AND NOT coalesce(regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
                          AND TRY_CAST(t AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_ts'
    END AS reason
  FROM v),
firsts AS (SELECT file_name, min(staged_at) AS first_at FROM staged_csv_lines GROUP BY file_name),
channel_rows AS (
  SELECT r.file_name, line_no, CAST(u AS BIGINT) AS userId, s AS sessionId, c AS channel
  FROM r JOIN firsts f ON f.file_name = r.file_name AND f.first_at = r.staged_at
  WHERE kind = 'channel' AND reason IS NULL),
timestamp_rows AS (
  SELECT r.file_name, line_no, s AS sessionId,
         CASE WHEN t IS NULL OR t = '' THEN NULL ELSE CAST(t AS TIMESTAMP) END AS ts
  FROM r JOIN firsts f ON f.file_name = r.file_name AND f.first_at = r.staged_at
  WHERE kind = 'timestamp' AND reason IS NULL)
"""

CSV_LINE_REJECTS_SQL = CHECKED_LINES_CTE + """
SELECT file_name, line_no, staged_at, line, reason FROM r WHERE reason IS NOT NULL
"""

LOAD_SESSION_CHANNELS_SQL = CHECKED_LINES_CTE + "SELECT * FROM channel_rows"

LOAD_SESSION_TIMESTAMPS_SQL = CHECKED_LINES_CTE + "SELECT * FROM timestamp_rows"

STAGED_FILE_REPORT_SQL = CHECKED_LINES_CTE + """,
deliveries AS (SELECT file_name, staged_at, any_value(kind) AS kind FROM l
               WHERE kind IS NOT NULL GROUP BY file_name, staged_at),
counts AS (SELECT file_name, staged_at, count(*) AS n, count(reason) AS nr FROM r
           GROUP BY file_name, staged_at)
SELECT dl.file_name, dl.staged_at, dl.kind, coalesce(n, 0) AS n_lines,
       coalesce(n, 0) - coalesce(nr, 0) AS n_accepted, coalesce(nr, 0) AS n_rejected,
       dl.staged_at > f.first_at AS skipped
FROM deliveries dl
LEFT JOIN counts ct ON ct.file_name = dl.file_name AND ct.staged_at = dl.staged_at
JOIN firsts f ON f.file_name = dl.file_name
"""

LATE_HITS_SQL = CHECKED_LINES_CTE + """
SELECT file_name, line_no, sessionId, ts,
       CAST(date_diff('day', CAST(ts AS DATE),
                      CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE))
            AS INTEGER) AS days_late
FROM timestamp_rows
WHERE ts IS NOT NULL
  AND CAST(ts AS DATE) < CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)
"""

SESSIONS_END_TO_END_SQL = CHECKED_LINES_CTE + """,
ch AS (SELECT userId, sessionId, channel FROM user_session_channel
       UNION ALL SELECT userId, sessionId, channel FROM channel_rows),
hi AS (SELECT sessionId, ts FROM session_timestamp
       UNION ALL SELECT sessionId, ts FROM timestamp_rows),
first AS (SELECT sessionId, min(ts) AS first_ts FROM hi WHERE ts IS NOT NULL GROUP BY sessionId)
SELECT c.userId, c.sessionId, c.channel, f.first_ts AS session_timestamp,
       CAST(date_trunc('week', CAST(f.first_ts AS DATE)) AS TIMESTAMP) AS session_week
FROM ch c JOIN first f ON c.sessionId = f.sessionId
"""

DAILY_SESSION_FILE_LOADS_SQL = CHECKED_LINES_CTE + """,
n AS (SELECT file_name, staged_at, count(*) - count(reason) AS n_loaded, count(reason) AS n_rejected
      FROM r GROUP BY file_name, staged_at),
dl AS (SELECT file_name, any_value(kind) AS kind, count(DISTINCT staged_at) AS n FROM l
       WHERE kind IS NOT NULL GROUP BY file_name)
SELECT dl.file_name, CASE kind WHEN 'channel' THEN 'user_session_channel' ELSE 'session_timestamp' END AS table_name,
       CAST(first_at AS DATE) AS loaded_on, coalesce(n_loaded, 0) AS n_loaded,
       coalesce(n_rejected, 0) AS n_rejected, dl.n - 1 AS n_skipped
FROM dl JOIN firsts f ON f.file_name = dl.file_name
LEFT JOIN n ON n.file_name = dl.file_name AND n.staged_at = f.first_at
"""

_COMPLETE_CTE = """
WITH complete AS (
  SELECT file_name, staged_at FROM resent_csv_lines WHERE line_no BETWEEN 1 AND file_lines
  GROUP BY file_name, staged_at HAVING count(DISTINCT line_no) = max(file_lines)),
whole AS (SELECT line_id, file_name, line_no, line, staged_at
          FROM resent_csv_lines SEMI JOIN complete USING (file_name, staged_at)),
"""

STAGED_SESSION_CONFLICTS_SQL = (
    _COMPLETE_CTE + "lines AS (SELECT * FROM staged_csv_lines UNION ALL BY NAME SELECT * FROM whole),"
    + CHECKED_LINES_CTE.replace("WITH l AS", "l AS", 1).replace("FROM staged_csv_lines", "FROM lines") + """
SELECT c.file_name, c.line_no, c.sessionId, c.userId, c.channel, p.userId AS loaded_userId,
       p.channel AS loaded_channel
FROM channel_rows c
JOIN (SELECT DISTINCT userId, sessionId, channel FROM user_session_channel) p ON p.sessionId = c.sessionId
WHERE (c.userId, c.channel) IS DISTINCT FROM (p.userId, p.channel)
""")

CHANNEL_CORRECTIONS_SQL = (
    _COMPLETE_CTE + CHECKED_LINES_CTE.replace("WITH l AS", "l AS", 1).replace("FROM staged_csv_lines", "FROM whole") + """,
w AS (SELECT c.* FROM channel_rows c JOIN firsts f ON f.file_name = c.file_name
      QUALIFY row_number() OVER (PARTITION BY sessionId
                                 ORDER BY first_at DESC, c.file_name DESC, line_no DESC) = 1)
SELECT userId, sessionId, channel FROM user_session_channel WHERE sessionId NOT IN (SELECT sessionId FROM w)
UNION ALL SELECT userId, sessionId, channel FROM w
""")
