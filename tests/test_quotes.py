import pytest

from tidemark.plans import quotes as plans
from tests.compare import assert_same_rows, duck

CASES = [
    (plans.failed_responses, plans.FAILED_RESPONSES_SQL),
    (plans.parse_daily_series, plans.PARSE_DAILY_SERIES_SQL),
    (plans.quote_response_summary, plans.QUOTE_RESPONSE_SUMMARY_SQL),
    (plans.bar_record_rejects, plans.BAR_RECORD_REJECTS_SQL),
    (plans.normalize_bars, plans.NORMALIZE_BARS_SQL),
    (plans.normalize_bars_decimal, plans.NORMALIZE_BARS_DECIMAL_SQL),
    (plans.payload_head_slice, plans.PAYLOAD_HEAD_SLICE_SQL),
    (plans.payload_tail_slice, plans.PAYLOAD_TAIL_SLICE_SQL),
    (plans.restated_bars, plans.RESTATED_BARS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir), sql)
