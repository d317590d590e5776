import math

import numpy as np
import pandas as pd
import pytest

from tidemark.plans import history as plans
from tests.compare import assert_same_rows, duck

CASES = [
    (plans.clean_daily_bars, plans.CLEAN_DAILY_BARS_SQL),
    (plans.daily_returns, plans.DAILY_RETURNS_SQL),
    (plans.rolling_volatility_20d, plans.ROLLING_VOLATILITY_20D_SQL),
    (plans.moving_average_crossovers, plans.MOVING_AVERAGE_CROSSOVERS_SQL),
    (plans.weekly_bars, plans.WEEKLY_BARS_SQL),
    (plans.monthly_bars, plans.MONTHLY_BARS_SQL),
    (plans.top_movers_per_day, plans.TOP_MOVERS_PER_DAY_SQL),
    (plans.weekly_volume_leaders, plans.WEEKLY_VOLUME_LEADERS_SQL),
    (plans.missing_trading_days, plans.MISSING_TRADING_DAYS_SQL),
    (plans.symbol_coverage, plans.SYMBOL_COVERAGE_SQL),
    (plans.latest_bars_per_symbol, plans.LATEST_BARS_PER_SYMBOL_SQL),
    (plans.read_price_day, plans.READ_PRICE_DAY_SQL),
    (plans.ohlc_inconsistencies, plans.OHLC_INCONSISTENCIES_SQL),
    (plans.listing_window_violations, plans.LISTING_WINDOW_VIOLATIONS_SQL),
    (plans.duplicate_bar_keys, plans.DUPLICATE_BAR_KEYS_SQL),
    (plans.max_drawdown, plans.MAX_DRAWDOWN_SQL),
    (plans.return_correlations, plans.RETURN_CORRELATIONS_SQL),
    (plans.symbol_freshness, plans.SYMBOL_FRESHNESS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir), sql)


def test_quantiles_within_rank_bound(spark, small_dir):
    got = {r.symbol: r for r in plans.approx_return_quantiles(spark, small_dir).collect()}
    rets = {}
    for r in plans.daily_returns(spark, small_dir).where("ret is not null").collect():
        rets.setdefault(r.symbol, []).append(r.ret)
    assert set(got) == set(rets)
    for sym, values in rets.items():
        values.sort()
        n = len(values)
        assert got[sym].n == n
        for q, v in ((0.05, got[sym].p05), (0.5, got[sym].p50), (0.95, got[sym].p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_ema_equals_recursion(spark, small_dir):
    a = 2 / 21
    clean = sorted(plans.clean_daily_bars(spark, small_dir).select("symbol", "date", "close").collect())
    want = {}
    prev = {}
    for r in clean:
        e = r.close if r.symbol not in prev else a * r.close + (1 - a) * prev[r.symbol]
        prev[r.symbol] = e
        want[(r.symbol, r.date)] = e
    got = {(r.symbol, r.date): r.ema_20 for r in plans.ema_close_20(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9)
