"""Plan checks: queries stay in the JVM (no row-at-a-time Python), no
window or exchange gathers a whole table into one partition, and filters
reach the Parquet scan."""

import re

import pytest

from tidemark.plans import batches, forecasting, history, prices, quotes, sessions, staging

LAZY = [
    sessions.summary_frame, sessions.first_session_hit, sessions.orphan_channel_rows,
    sessions.sessions_without_channel, sessions.duplicate_channel_sessions, sessions.repeated_hits,
    sessions.session_duration_stats, sessions.high_volume_sessions, sessions.daily_active_users,
    sessions.approx_distinct_users_per_week, sessions.weekly_channel_sessions,
    sessions.channel_share_by_week, sessions.user_first_touch_channel,
    sessions.weekly_retention_cohorts,
    history.clean_daily_bars, history.daily_returns, history.rolling_volatility_20d,
    history.moving_average_crossovers, history.weekly_bars, history.monthly_bars,
    history.top_movers_per_day, history.weekly_volume_leaders, history.missing_trading_days,
    history.symbol_coverage, history.latest_bars_per_symbol, history.read_price_day,
    history.ohlc_inconsistencies, history.listing_window_violations, history.duplicate_bar_keys,
    history.approx_return_quantiles, history.max_drawdown,
    forecasting.drift_models, forecasting.unfittable_series,
    forecasting.price_forecast_calendar_days, forecasting.rolling_origin_backtest,
    quotes.failed_responses, quotes.parse_daily_series, quotes.quote_response_summary,
    quotes.bar_record_rejects, quotes.normalize_bars, quotes.normalize_bars_decimal,
    quotes.payload_head_slice, quotes.payload_tail_slice, quotes.restated_bars,
    prices.classify_price_changes, prices.upsert_load_report, prices.refresh_failed_symbols,
    prices.refreshed_rows, prices.upsert_rejected_responses,
    batches.batch_run_windows, batches.unpack_column_batches, batches.empty_column_batches,
    batches.previous_close_gap,
    staging.csv_line_rejects, staging.staged_file_report, staging.late_hits,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", LAZY, ids=[f.__name__ for f in LAZY])
def test_plan_shape(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython", plan)
    assert "SinglePartition" not in plan
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "window without a partition key"


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(history.read_price_day(spark, small_dir))
    assert "GreaterThanOrEqual(date,2024-10-10)" in plan
    scan = _plan(sessions.first_session_hit(spark, small_dir))
    assert "IsNotNull(ts)" in scan
    assert re.search(r"ReadSchema: struct<sessionId:string,ts:timestamp_ntz>", scan)


def test_python_only_where_needed(spark, small_dir):
    assert "FlatMapGroupsInPandas" in _plan(history.ema_close_20(spark, small_dir))
    assert "FlatMapGroupsInPandas" in _plan(history.return_correlations(spark, small_dir))


def test_correlated_pairs_are_not_moved_again(spark, small_dir):
    # There are far more pairs than returns, so they leave their task ready for use.
    above = _plan(history.return_correlations(spark, small_dir)).split("FlatMapGroupsInPandas")[0]
    assert "Exchange" not in above and "Join" not in above
