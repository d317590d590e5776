import pytest

from tidemark.plans import batches as plans
from tests.compare import assert_same_rows, duck

CASES = [
    (plans.batch_run_windows, plans.BATCH_RUN_WINDOWS_SQL),
    (plans.unpack_column_batches, plans.UNPACK_COLUMN_BATCHES_SQL),
    (plans.empty_column_batches, plans.EMPTY_COLUMN_BATCHES_SQL),
    (plans.load_price_day, plans.LOAD_PRICE_DAY_SQL),
    (plans.backfill_price_days, plans.BACKFILL_PRICE_DAYS_SQL),
    (plans.previous_close_gap, plans.PREVIOUS_CLOSE_GAP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir), sql)
