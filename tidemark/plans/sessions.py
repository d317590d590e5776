"""Session analytics: the session summary job and the audits and reports
built on the two raw session tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audience
from tidemark.operators import sessions as ops
from tidemark.operators.links import linked_groups
from tidemark.session import new_workspace
from tidemark.sinks.tables import replace_table, table_location
from tidemark.sources.tables import read_table

SUMMARY_TABLE = "analytics.session_summary"
SKETCH_TABLE = "analytics.daily_user_sketches"


def _channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_session_channel")


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "session_timestamp")


def store_session_summary(channels: DataFrame, hits: DataFrame, root: str) -> DataFrame:
    """Compute the summary and replace ``analytics.session_summary`` under
    ``root``; the previous table stays if anything fails before publishing."""
    summary = ops.session_summary(channels, hits)
    return replace_table(summary, table_location(root, SUMMARY_TABLE))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per channel row whose session has a non-null hit, with the
    session's first hit time and week start, stored as a replaced table."""
    root = new_workspace(spark, "session-summary")
    return store_session_summary(_channels(spark, tables_dir), _hits(spark, tables_dir), root)


def summary_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session summary as a lazy DataFrame, for the reports built on it."""
    return ops.session_summary(_channels(spark, tables_dir), _hits(spark, tables_dir))


def first_session_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's earliest non-null hit and its number of non-null hits."""
    return ops.first_hits(_hits(spark, tables_dir))


def orphan_channel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.orphan_channel_rows(_channels(spark, tables_dir), _hits(spark, tables_dir))


def sessions_without_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sessions_without_channel(_channels(spark, tables_dir), _hits(spark, tables_dir))


def duplicate_channel_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_channel_sessions(_channels(spark, tables_dir))


def repeated_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.repeated_hits(_hits(spark, tables_dir))


def session_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.session_duration_stats(_hits(spark, tables_dir))


def high_volume_sessions(spark: SparkSession, tables_dir: str, min_rows: int = 100) -> DataFrame:
    return ops.high_volume_sessions(_hits(spark, tables_dir), min_rows)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_active_users(_channels(spark, tables_dir), _hits(spark, tables_dir))


def approx_distinct_users_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_users_per_week(_channels(spark, tables_dir), _hits(spark, tables_dir))


def weekly_channel_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekly_channel_sessions(summary_frame(spark, tables_dir))


def channel_share_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.channel_share_by_week(summary_frame(spark, tables_dir))


def user_first_touch_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.user_first_touch_channel(summary_frame(spark, tables_dir))


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekly_retention_cohorts(summary_frame(spark, tables_dir))


def weekly_user_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly active users, split into new, retained and returning, and the users lost."""
    return ops.weekly_user_growth(summary_frame(spark, tables_dir))


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of the last 7 and 28 days per day and channel, from stored daily sketches."""
    sketches = audience.daily_user_sketches(_hits(spark, tables_dir), _channels(spark, tables_dir))
    stored = replace_table(sketches, table_location(new_workspace(spark, "rolling-users"), SKETCH_TABLE))
    return audience.rolling_users(stored)


def linked_user_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users that share sessions, directly or through others, with the size of their group."""
    channels = _channels(spark, tables_dir).select("userId", "sessionId")
    groups = linked_groups(channels, member="userId", shared="sessionId")
    sizes = (channels.join(groups, "userId").groupBy("group_id")
             .agg(F.count_distinct("userId").alias("n_users"), F.count_distinct("sessionId").alias("n_sessions")))
    return groups.join(sizes, "group_id").select("userId", "group_id", "n_users", "n_sessions")


# SQL (DuckDB) stating what each query returns, over the tables
# registered as views under their own names.

_SUMMARY_CTE = """
WITH first AS (
  SELECT sessionId, min(ts) AS first_ts FROM session_timestamp
  WHERE ts IS NOT NULL GROUP BY sessionId),
summary AS (
  SELECT c.userId, c.sessionId, c.channel, f.first_ts AS session_timestamp,
         CAST(date_trunc('week', CAST(f.first_ts AS DATE)) AS TIMESTAMP) AS session_week
  FROM user_session_channel c JOIN first f ON c.sessionId = f.sessionId)
"""

SESSION_SUMMARY_SQL = _SUMMARY_CTE + "SELECT * FROM summary"

FIRST_SESSION_HIT_SQL = """
SELECT sessionId, min(ts) AS first_ts, count(*) AS n_hits
FROM session_timestamp WHERE ts IS NOT NULL GROUP BY sessionId
"""

ORPHAN_CHANNEL_ROWS_SQL = """
WITH s AS (SELECT sessionId, count(ts) AS n_ts FROM session_timestamp GROUP BY sessionId)
SELECT c.userId, c.sessionId, c.channel, s.sessionId IS NOT NULL AS has_null_hits
FROM user_session_channel c LEFT JOIN s ON c.sessionId = s.sessionId
WHERE s.sessionId IS NULL OR s.n_ts = 0
"""

SESSIONS_WITHOUT_CHANNEL_SQL = """
SELECT sessionId, count(*) AS n_hits, min(ts) AS first_ts
FROM session_timestamp t
WHERE NOT EXISTS (SELECT 1 FROM user_session_channel c WHERE c.sessionId = t.sessionId)
GROUP BY sessionId
"""

DUPLICATE_CHANNEL_SESSIONS_SQL = """
SELECT sessionId, count(*) AS n_rows, count(DISTINCT userId) AS n_users,
       count(DISTINCT channel) AS n_channels,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT userId, sessionId, channel
                   FROM user_session_channel d WHERE d.sessionId = c.sessionId)) AS exact_repeats
FROM user_session_channel c GROUP BY sessionId HAVING count(*) > 1
"""

REPEATED_HITS_SQL = """
SELECT sessionId, ts, count(*) AS n_rows FROM session_timestamp
WHERE ts IS NOT NULL GROUP BY sessionId, ts HAVING count(*) > 1
"""

SESSION_DURATION_STATS_SQL = """
SELECT sessionId, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_hits,
       count(DISTINCT ts) AS n_distinct_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s
FROM session_timestamp WHERE ts IS NOT NULL GROUP BY sessionId
"""

HIGH_VOLUME_SESSIONS_SQL = """
SELECT sessionId, count(*) AS n_rows, count(DISTINCT CAST(ts AS DATE)) AS n_days,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM session_timestamp GROUP BY sessionId HAVING count(*) > 100
"""

DAILY_ACTIVE_USERS_SQL = """
WITH h AS (SELECT sessionId, CAST(ts AS DATE) AS day FROM session_timestamp
           WHERE ts IS NOT NULL
             AND sessionId IN (SELECT sessionId FROM user_session_channel)),
u AS (SELECT DISTINCT h.day, c.userId FROM (SELECT DISTINCT sessionId, day FROM h) h
      JOIN user_session_channel c ON c.sessionId = h.sessionId)
SELECT h.day, (SELECT count(DISTINCT userId) FROM u WHERE u.day = h.day) AS n_users,
       count(DISTINCT h.sessionId) AS n_sessions, count(*) AS n_hits
FROM h GROUP BY h.day
"""

WEEKLY_CHANNEL_SESSIONS_SQL = _SUMMARY_CTE + """
SELECT session_week, channel, count(*) AS n_rows, count(DISTINCT sessionId) AS n_sessions,
       count(DISTINCT userId) AS n_users
FROM summary GROUP BY session_week, channel
"""

CHANNEL_SHARE_BY_WEEK_SQL = _SUMMARY_CTE + """
SELECT session_week, channel, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY session_week) AS share
FROM summary GROUP BY session_week, channel
"""

USER_FIRST_TOUCH_CHANNEL_SQL = _SUMMARY_CTE + """
SELECT userId, first.s AS first_session_id, first.t AS first_ts, first.c AS channel, n_sessions
FROM (SELECT userId,
             min({'t': session_timestamp, 's': sessionId, 'nn': channel IS NOT NULL,
                  'c': channel}) AS first,
             count(DISTINCT sessionId) AS n_sessions
      FROM summary GROUP BY userId)
"""

WEEKLY_RETENTION_COHORTS_SQL = _SUMMARY_CTE + """,
active AS (SELECT DISTINCT userId, session_week FROM summary),
cohort AS (SELECT userId, min(session_week) AS cohort_week FROM active GROUP BY userId)
SELECT c.cohort_week,
       CAST(date_diff('day', CAST(c.cohort_week AS DATE), CAST(a.session_week AS DATE)) / 7 AS INTEGER) AS weeks_since,
       count(*) AS n_users,
       (SELECT count(*) FROM cohort c2 WHERE c2.cohort_week = c.cohort_week) AS cohort_size
FROM active a JOIN cohort c USING (userId)
GROUP BY 1, 2
"""

WEEKLY_USER_GROWTH_SQL = _SUMMARY_CTE + """,
a AS (SELECT DISTINCT userId, session_week AS w FROM summary),
weeks AS (SELECT unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS w FROM a),
f AS (SELECT userId, min(w) AS first FROM a GROUP BY userId),
now AS (
  SELECT a.w, count(*) AS n_active, count(*) FILTER (WHERE f.first = a.w) AS n_new,
         count(*) FILTER (WHERE p.w IS NOT NULL) AS n_retained
  FROM a JOIN f ON f.userId = a.userId
  LEFT JOIN a p ON p.userId = a.userId AND p.w = a.w - INTERVAL 7 DAY GROUP BY a.w),
lost AS (
  SELECT a.w + INTERVAL 7 DAY AS w, count(*) AS n_lost FROM a
  WHERE NOT EXISTS (SELECT 1 FROM a n WHERE n.userId = a.userId AND n.w = a.w + INTERVAL 7 DAY)
  GROUP BY a.w)
SELECT weeks.w AS session_week, coalesce(n_active, 0) AS n_active, coalesce(n_new, 0) AS n_new,
       coalesce(n_retained, 0) AS n_retained,
       coalesce(n_active - n_new - n_retained, 0) AS n_returning, coalesce(n_lost, 0) AS n_lost
FROM weeks LEFT JOIN now ON now.w = weeks.w LEFT JOIN lost ON lost.w = weeks.w
"""

# Exact numbers; the query may differ from them by 5%.
ROLLING_ACTIVE_USERS_SQL = """
WITH a AS (SELECT DISTINCT CAST(t.ts AS DATE) AS active, c.channel, c.userId
           FROM session_timestamp t JOIN user_session_channel c ON c.sessionId = t.sessionId
           WHERE t.ts IS NOT NULL AND c.userId IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(active), max(active), INTERVAL 1 DAY)) AS DATE) AS day FROM a)
SELECT day, channel, count(DISTINCT userId) FILTER (WHERE active > day - 7) AS approx_users_7d,
       count(DISTINCT userId) AS approx_users_28d
FROM d JOIN a ON active BETWEEN day - 27 AND day GROUP BY day, channel
"""

LINKED_USER_GROUPS_SQL = """
WITH RECURSIVE link AS (
  SELECT DISTINCT a.userId AS a, b.userId AS b
  FROM user_session_channel a JOIN user_session_channel b ON a.sessionId = b.sessionId AND a.userId <> b.userId),
reach AS (SELECT a, b FROM link UNION SELECT reach.a, link.b FROM reach JOIN link ON link.a = reach.b),
grp AS (SELECT a AS userId, min(b) AS group_id FROM reach GROUP BY a),
size AS (SELECT group_id, count(DISTINCT c.userId) AS n_users, count(DISTINCT sessionId) AS n_sessions
         FROM user_session_channel c JOIN grp ON grp.userId = c.userId GROUP BY group_id)
SELECT userId, group_id, n_users, n_sessions FROM grp JOIN size USING (group_id)
"""
