import pytest

from tidemark.plans import staging as plans
from tests.compare import assert_same_rows, duck

CASES = [
    (plans.csv_line_rejects, plans.CSV_LINE_REJECTS_SQL),
    (plans.staged_file_report, plans.STAGED_FILE_REPORT_SQL),
    (plans.load_session_channels, plans.LOAD_SESSION_CHANNELS_SQL),
    (plans.load_session_timestamps, plans.LOAD_SESSION_TIMESTAMPS_SQL),
    (plans.late_hits, plans.LATE_HITS_SQL),
    (plans.sessions_end_to_end, plans.SESSIONS_END_TO_END_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir), sql)
