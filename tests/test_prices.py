import pytest

from tidemark.plans import prices as plans
from tests.compare import assert_same_rows, duck

CASES = [
    (plans.upsert_prices, plans.UPSERT_PRICES_SQL),
    (plans.classify_price_changes, plans.CLASSIFY_PRICE_CHANGES_SQL),
    (plans.upsert_load_report, plans.UPSERT_LOAD_REPORT_SQL),
    (plans.fetch_and_load_prices, plans.FETCH_AND_LOAD_PRICES_SQL),
    (plans.refresh_prices, plans.REFRESH_PRICES_SQL),
    (plans.refresh_failed_symbols, plans.REFRESH_FAILED_SYMBOLS_SQL),
    (plans.training_frame, plans.TRAINING_FRAME_SQL),
    (plans.forecast_prices, plans.FORECAST_PRICES_SQL),
    (plans.upsert_rejected_responses, plans.UPSERT_REJECTED_RESPONSES_SQL),
    (plans.forecast_skipped_symbols, plans.FORECAST_SKIPPED_SYMBOLS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir), sql)
