import datetime as dt

import pytest
from pyspark.sql import types as T

from tidemark.operators import sessions as ops
from tidemark.plans import sessions as plans
from tests.compare import assert_same_rows, duck

CASES = [
    (plans.session_summary, plans.SESSION_SUMMARY_SQL),
    (plans.first_session_hit, plans.FIRST_SESSION_HIT_SQL),
    (plans.orphan_channel_rows, plans.ORPHAN_CHANNEL_ROWS_SQL),
    (plans.sessions_without_channel, plans.SESSIONS_WITHOUT_CHANNEL_SQL),
    (plans.duplicate_channel_sessions, plans.DUPLICATE_CHANNEL_SESSIONS_SQL),
    (plans.repeated_hits, plans.REPEATED_HITS_SQL),
    (plans.session_duration_stats, plans.SESSION_DURATION_STATS_SQL),
    (plans.high_volume_sessions, plans.HIGH_VOLUME_SESSIONS_SQL),
    (plans.daily_active_users, plans.DAILY_ACTIVE_USERS_SQL),
    (plans.weekly_channel_sessions, plans.WEEKLY_CHANNEL_SESSIONS_SQL),
    (plans.channel_share_by_week, plans.CHANNEL_SHARE_BY_WEEK_SQL),
    (plans.user_first_touch_channel, plans.USER_FIRST_TOUCH_CHANNEL_SQL),
    (plans.weekly_retention_cohorts, plans.WEEKLY_RETENTION_COHORTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir), sql)


CHANNEL_SCHEMA = T.StructType([T.StructField("userId", T.LongType()),
                               T.StructField("sessionId", T.StringType()),
                               T.StructField("channel", T.StringType())])
HIT_SCHEMA = T.StructType([T.StructField("sessionId", T.StringType()),
                           T.StructField("ts", T.TimestampNTZType())])


def _ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def test_summary_small_case(spark):
    channels = spark.createDataFrame(
        [(1, "a", "search"), (2, "b", None), (3, "c", "email"), (4, "d", "email"),
         (5, "f", "social"), (6, "f", "social")], CHANNEL_SCHEMA)
    hits = spark.createDataFrame(
        [("a", _ts("2024-10-21 00:00:00")), ("a", _ts("2024-10-20 23:59:59")), ("a", None),
         ("b", _ts("2024-10-21 00:00:00")), ("b", _ts("2024-10-21 00:00:00")),
         ("c", None), ("e", _ts("2024-10-22 08:00:00")), ("f", _ts("2025-01-01 12:00:00"))],
        HIT_SCHEMA)
    got = sorted(ops.session_summary(channels, hits).collect(), key=lambda r: r.userId)
    assert [(r.userId, r.sessionId, r.channel, r.session_timestamp, r.session_week) for r in got] == [
        (1, "a", "search", _ts("2024-10-20 23:59:59"), _ts("2024-10-14 00:00:00")),
        (2, "b", None, _ts("2024-10-21 00:00:00"), _ts("2024-10-21 00:00:00")),
        (5, "f", "social", _ts("2025-01-01 12:00:00"), _ts("2024-12-30 00:00:00")),
        (6, "f", "social", _ts("2025-01-01 12:00:00"), _ts("2024-12-30 00:00:00")),
    ]
    orphans = sorted((r.sessionId, r.has_null_hits)
                     for r in ops.orphan_channel_rows(channels, hits).collect())
    assert orphans == [("c", True), ("d", False)]


def test_approx_users_within_five_percent(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        got = {r.week_start: r.approx_users
               for r in plans.approx_distinct_users_per_week(spark, d).collect()}
        exact = dict(duck(d).execute("""
            SELECT CAST(date_trunc('week', CAST(t.ts AS DATE)) AS TIMESTAMP), count(DISTINCT c.userId)
            FROM session_timestamp t JOIN user_session_channel c USING (sessionId)
            WHERE t.ts IS NOT NULL GROUP BY 1""").fetchall())
        assert set(got) == set(exact)
        for week, n in exact.items():
            assert abs(got[week] - n) <= 0.05 * n


def test_first_per_key_equals_grouped_min(spark):
    from tidemark.operators.keyed import first_per_key
    hits = spark.createDataFrame(
        [("a", _ts("2024-01-02 00:00:00")), ("a", _ts("2024-01-01 00:00:00")),
         ("b", None), ("b", _ts("2024-01-05 00:00:00"))], HIT_SCHEMA)
    got = {r.sessionId: r.ts for r in first_per_key(hits.where("ts is not null"),
                                                     ["sessionId"], ["ts"]).collect()}
    assert got == {"a": _ts("2024-01-01 00:00:00"), "b": _ts("2024-01-05 00:00:00")}


def test_hot_session_holding_a_third_of_hits(spark):
    # Made-up hits: one probe session holds a third of all rows.
    base = dt.datetime(2024, 10, 1)
    hits = [("probe", base + dt.timedelta(minutes=i)) for i in range(300)]
    hits += [(f"s{i % 60}", base + dt.timedelta(hours=i % 48, seconds=i)) for i in range(600)]
    hits += [("probe", None), ("s1", None)]
    channels = [(1, "probe", "direct")] + [(100 + i % 7, f"s{i}", "email") for i in range(60)]
    h = spark.createDataFrame(hits, HIT_SCHEMA)
    c = spark.createDataFrame(channels, CHANNEL_SCHEMA)
    first = {}
    for s, t in hits:
        if t is not None:
            first[s] = min(t, first.get(s, t))
    got = {(r.userId, r.sessionId): r.session_timestamp
           for r in ops.session_summary(c, h).collect()}
    assert got == {(u, s): first[s] for u, s, _ in channels}
    stats = {r.sessionId: (r.n_hits, r.n_distinct_ts) for r in ops.session_duration_stats(h).collect()}
    assert stats["probe"] == (300, 300)
    days = {r.day: (r.n_users, r.n_sessions, r.n_hits) for r in ops.daily_active_users(c, h).collect()}
    want = {}
    for s, t in hits:
        if t is None:
            continue
        users = {u for u, cs, _ in channels if cs == s}
        d = want.setdefault(t.date(), [set(), set(), 0])
        d[0] |= users
        d[1].add(s)
        d[2] += 1
    assert days == {k: (len(v[0]), len(v[1]), v[2]) for k, v in want.items()}
